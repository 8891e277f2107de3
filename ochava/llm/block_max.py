"""Exact top-k dot product search over sparse, non-negative vectors with a block-max inverted index.

Indexed vectors get sequential IDs and are split into blocks. Each posting list stores its maximum
weight per block, which gives an upper bound on a query's score in that block. Blocks are scored in
descending order of upper bound, stopping early once all remaining bounds are below the k-th best
score (Ding and Suel, 2011; Mallia et al., 2024).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ochava.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

# Term IDs in ascending order, and their weights.
SparseVector = tuple[Sequence[int], Sequence[float]]

_BLOCK_SIZE = 32
_QUERY_BATCH_SIZE = 128
# Round scores so that floating-point summation order cannot affect tie-breaking.
_ROUNDING_DIGITS = 12


def _flatten(
    vectors: Sequence[SparseVector],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = np.array([term for terms, _ in vectors for term in terms], int)
    weights = np.array([weight for _, weights in vectors for weight in weights], float)
    return terms, weights, lengths_to_offsets([len(terms) for terms, _ in vectors])


class BlockMaxIndex(NamedTuple):
    """Inverted index sorted by term and vector ID. A *run* is one term's postings in one block."""

    n_vectors: int
    n_blocks: int
    run_keys: np.ndarray
    run_maxima: np.ndarray
    run_offsets: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, vectors: Sequence[SparseVector]) -> "BlockMaxIndex":
        """Index ``vectors``. Upper bounds are tightest when similar vectors are adjacent."""
        terms, weights, offsets = _flatten(vectors)
        term_order = np.argsort(terms, kind="stable")
        blocks, slots = np.divmod(
            offsets_to_row_indices(offsets)[term_order], _BLOCK_SIZE
        )
        n_blocks = -(-len(vectors) // _BLOCK_SIZE)
        weights = weights[term_order]
        keys, starts = np.unique(
            terms[term_order] * n_blocks + blocks, return_index=True
        )
        maxima = np.maximum.reduceat(weights, starts)
        return cls(
            len(vectors),
            n_blocks,
            keys,
            maxima,
            np.append(starts, len(slots)),
            slots,
            weights,
        )

    def search(
        self, queries: Sequence[SparseVector], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return top ``k`` vector IDs and scores per query, padded with -1. Lower IDs win ties."""
        top_ids = np.full((len(queries), k), -1)
        top_scores = np.full((len(queries), k), -1.0)
        for start in range(0, len(queries) if self.n_vectors else 0, _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            self._improve(_flatten(queries[batch]), top_ids[batch], top_scores[batch])
        return top_ids, top_scores

    def _bounds(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute an upper bound on each query's score in each block."""
        first_runs = self.run_keys.searchsorted(terms * self.n_blocks)
        n_runs = self.run_keys.searchsorted((terms + 1) * self.n_blocks) - first_runs
        runs = concat_ranges(first_runs, n_runs)
        bins = (
            offsets_to_row_indices(offsets).repeat(n_runs) * self.n_blocks
            + self.run_keys[runs] % self.n_blocks
        )
        products = weights.repeat(n_runs) * self.run_maxima[runs]
        bounds = np.bincount(bins, products, (len(offsets) - 1) * self.n_blocks)
        return bounds.reshape(-1, self.n_blocks)

    def _score(
        self, queries: tuple, query_ids: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Score query ``query_ids[i]`` against every vector in ``blocks[i]``."""
        terms, weights, offsets = queries
        n_terms = np.diff(offsets)[query_ids]
        entries, pairs = concat_ranges(offsets[query_ids], n_terms), np.arange(
            len(query_ids)
        ).repeat(n_terms)
        runs = find_sorted(
            self.run_keys, terms[entries] * self.n_blocks + blocks[pairs]
        )
        entries, pairs, runs = (array[runs >= 0] for array in (entries, pairs, runs))
        lengths = self.run_offsets[runs + 1] - self.run_offsets[runs]
        postings = concat_ranges(self.run_offsets[runs], lengths)
        bins = pairs.repeat(lengths) * _BLOCK_SIZE + self.slots[postings]
        products = weights[entries].repeat(lengths) * self.weights[postings]
        return (
            np.bincount(bins, products, len(query_ids) * _BLOCK_SIZE)
            .reshape(-1, _BLOCK_SIZE)
            .round(_ROUNDING_DIGITS)
        )

    def _improve(
        self, queries: tuple, top_ids: np.ndarray, top_scores: np.ndarray
    ) -> None:
        """Update the top-k results in place, doubling the number of blocks in each iteration."""
        bounds = self._bounds(*queries) + 10.0**-_ROUNDING_DIGITS
        block_order = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, block_order, 1)
        n_visited = 0
        while n_visited < self.n_blocks:
            block_slice = slice(n_visited, 2 * n_visited + 1)
            n_visited = 2 * n_visited + 1
            is_candidate = bounds[:, block_slice] >= top_scores[:, -1:]
            active = np.flatnonzero(is_candidate[:, 0])
            if not len(active):
                return
            blocks = block_order[active, block_slice]
            is_candidate = is_candidate[active]
            scores = np.full((*blocks.shape, _BLOCK_SIZE), -np.inf)
            scores[is_candidate] = self._score(
                queries, active[is_candidate.nonzero()[0]], blocks[is_candidate]
            )
            vector_ids = blocks[:, :, None] * _BLOCK_SIZE + np.arange(_BLOCK_SIZE)
            scores[vector_ids >= self.n_vectors] = -np.inf

            vector_ids = np.hstack(
                [top_ids[active], vector_ids.reshape(len(active), -1)]
            )
            scores = np.hstack([top_scores[active], scores.reshape(len(active), -1)])
            top_indices = np.lexsort((vector_ids, -scores))[:, : top_ids.shape[1]]
            top_ids[active] = np.take_along_axis(vector_ids, top_indices, 1)
            top_scores[active] = np.take_along_axis(scores, top_indices, 1)

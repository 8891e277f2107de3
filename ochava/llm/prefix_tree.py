"""Compute the Jaccard self-join of one tile of ordered sets by traversing a prefix tree.

The sorted sets form a path-compressed trie: each node is a range of sets, and its edge holds the
next tokens common to all of them. All probes traverse the tree as a batch. An edge's overlap with a
probe is computed once for the whole subtree, and the probe is pruned when even the longest
remaining path cannot reach the similarity threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise, repeat

import numpy as np

from ochava.llm.arrays import offsets_to_row_indices


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    return int(np.append(a[:n] != b[:n], True).argmax())


class PrefixTree:
    """A trie that stores each set as a path of token IDs, numbered from 0 in the global order.

    Args:
        tokens: Each set's tokens in ascending order, delimited by ``offsets``. Tokens unique to one
            set may be omitted.
        sizes: The full size of each set.
    """

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> None:
        paths = np.split(tokens, offsets[1:-1])
        sort_keys = [path.astype(">u4").tobytes() for path in paths]
        self._sets = np.array(sorted(range(len(paths)), key=sort_keys.__getitem__))
        self._paths = [paths[i] for i in self._sets]
        self._sizes, self._lengths = sizes[self._sets], np.diff(offsets)[self._sets]
        self._forks = np.array(
            [_common_prefix_length(a, b) for a, b in pairwise(self._paths)], int
        )
        self._bits = np.zeros((len(paths), tokens.max(initial=0) // 64 + 1), np.uint64)
        bitset_indices = (
            np.argsort(self._sets)[offsets_to_row_indices(offsets)],
            tokens >> 6,
        )
        np.bitwise_or.at(
            self._bits, bitset_indices, 1 << (tokens & 63).astype(np.uint64)
        )

    def _cross(
        self, probes: np.ndarray, path_idx: int, start: int, end: int
    ) -> tuple[np.ndarray, ...]:
        """Count each probe's tokens within an edge's token range, and those matching the edge."""
        tokens = self._paths[path_idx]
        low = int(tokens[start - 1]) + 1 if start else 0
        high = int(tokens[end - 1])
        word_range = slice(low >> 6, (high >> 6) + 1)
        consumed = self._bits[probes, word_range]
        consumed[:, 0] &= (1 << 64) - (1 << (low & 63))
        consumed[:, -1] &= (2 << (high & 63)) - 1
        matched = consumed & self._bits[path_idx, word_range]
        return tuple(
            np.bitwise_count(bits).sum(1, dtype=int) for bits in (consumed, matched)
        )

    def links(
        self, threshold: Fraction, groups: np.ndarray, all_pairs: bool = False
    ) -> Iterator[tuple[int, int, int]]:
        """Yield pairs of similar sets with their overlap.

        Unless ``all_pairs`` is set, yield only enough pairs to preserve the connected components.
        Sets with the same ID in ``groups`` are already connected and are not compared.
        """
        groups = groups[self._sets]
        size_coeff = threshold.numerator
        overlap_coeff = threshold.numerator + threshold.denominator
        all_probes = np.arange(len(groups))
        stack = [
            (0, len(groups), 0, all_probes, np.zeros_like(all_probes), self._lengths)
        ]
        while stack:
            first, stop, start, probes, overlap, remaining = stack.pop()
            prefix_lengths = self._forks[first : stop - 1]
            end = prefix_lengths.min() if len(prefix_lengths) else self._lengths[first]
            if end > start:
                consumed, matched = self._cross(probes, first, start, end)
                overlap, remaining = overlap + matched, remaining - consumed

            max_overlap = overlap + np.minimum(
                remaining, self._lengths[first:stop].max() - end
            )
            min_size = np.maximum(self._sizes[first:stop].min(), max_overlap)
            active = (
                overlap_coeff * max_overlap
                >= size_coeff * (self._sizes[probes] + min_size)
            ) & (probes < stop - 1)
            if (groups[first:stop] == groups[first]).all():
                active &= groups[probes] != groups[first]
            if not active.any():
                continue
            probes, overlap, remaining = (
                probes[active],
                overlap[active],
                remaining[active],
            )

            if len(prefix_lengths):
                bounds = [
                    first,
                    *(first + 1 + np.flatnonzero(prefix_lengths == end)),
                    stop,
                ]
                stack += [
                    (a, b, end, probes, overlap, remaining)
                    for b, a in pairwise(bounds[::-1])
                ]
                continue
            if not all_pairs:
                matched_groups, first_indices = np.unique(
                    groups[probes], return_index=True
                )
                groups[np.isin(groups, matched_groups)] = groups[first]
                probes, overlap = probes[first_indices], overlap[first_indices]
            yield from zip(self._sets[probes], repeat(self._sets[first]), overlap)

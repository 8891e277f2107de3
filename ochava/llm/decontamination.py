"""Detect benchmark contamination in documents with approximate string matching.

A passage of ``m`` characters that occurs with at most ``k`` edits retains ``m + 1 - q * (k + 1)``
of its q-grams (the q-gram lemma), and they lie on ``k + 1`` adjacent diagonals. Shared q-grams are
therefore counted in overlapping bands of diagonals, and only bands that meet this threshold are
aligned (SWIFT: Rasmussen, Stoye and Myers, 2006). The filter has no false negatives. Alignments
extend in both directions from seed q-grams, so a passage may start and end anywhere in its item.

The benchmark is broadcast in blocks of bounded size, so q-grams are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ochava.llm import arrays
from ochava.llm.folding import SPACE, CharNormalizer, decode_code_points
from ochava.llm.frames import (
    Materializer,
    join_lookup,
    make_sliced_udf,
    row_key,
    store,
    to_utf8_bytes,
    workspace,
)
from ochava.operators.lookup import broadcast_if_small

_PADDING = 0
_HIT_BATCH_SIZE = 1 << 20
_CELL_BATCH_SIZE = 1 << 17
_ROW_BATCH_SIZE = 8
_LEAKS_SCHEMA = "array<struct<item_id: long, start: long, end: long, edits: long>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains part of a benchmark item.

    Attributes:
        passage_chars: Minimum length of a leaked passage in normalized characters, starting
            anywhere in the item. Shorter items must match in full.
        edit_percent: Edits allowed per 100 characters. For short items, the budget is capped so
            that at least one q-gram stays intact.
        q: The q-gram length.
        min_item_chars: Minimum item length. Shorter items, such as "None of the above", are too
            generic to indicate contamination and are ignored.
    """

    passage_chars: int = 50
    edit_percent: int = 10
    q: int = 8
    min_item_chars: int = 30

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_item_chars <= self.passage_chars:
            raise ValueError(
                "q, min_item_chars and passage_chars must be positive and ascending"
            )
        lengths = range(self.passage_chars, self.longest + 1)
        if not all(
            0 < self.q * (n * self.edit_percent // 100 + 1) <= n for n in lengths
        ):
            raise ValueError("that many edits could destroy every q-gram; lower q")

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(lengths * self.edit_percent // 100, lengths // self.q - 1)

    @property
    def longest(self) -> int:
        """Maximum passage length to check. Longer leaks split in two, one part within budget."""
        return 2 * self.passage_chars - 1

    @property
    def max_edits(self) -> int:
        """Maximum edit distance to check. Every leak contains a match within this distance."""
        return self.longest * self.edit_percent // 100

    @property
    def band_step(self) -> int:
        """Stride between bands. Bands are two strides wide, so any alignment fits in one."""
        return self.max_edits + 1

    @property
    def reach(self) -> int:
        """Maximum distance between the q-grams needed to detect a leak."""
        return self.longest + self.band_step


def _normalize_texts(
    texts: pa.Array, folding: CharNormalizer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize and collapse spaces; return characters, offsets and positions in the originals."""
    code_points, offsets = decode_code_points(texts)
    chars = folding.apply(code_points)
    is_non_space = chars != SPACE
    follows_non_space = np.append(False, is_non_space)
    follows_non_space[offsets] = False
    source_indices = np.flatnonzero(is_non_space | follows_non_space[:-1])
    new_offsets = source_indices.searchsorted(offsets)
    return (
        chars.take(source_indices),
        new_offsets,
        source_indices - offsets[:-1].repeat(np.diff(new_offsets)),
    )


class _ItemIndex(NamedTuple):
    """The items of a benchmark block, and a hash table of their q-grams."""

    chars: np.ndarray
    item_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    grams_needed: np.ndarray
    slot_shift: int
    slot_used: np.ndarray
    slot_offsets: np.ndarray
    gram_hashes: np.ndarray
    gram_items: np.ndarray
    gram_places: np.ndarray


def _min_shared_qgrams(item_lengths: np.ndarray, rule: LeakRule) -> np.ndarray:
    """Return each item's minimum q-gram lemma bound over all possible passage lengths."""
    lengths = np.arange(rule.longest + 1)
    bounds = lengths + 1 - rule.q * (rule.budgets(lengths) + 1)
    bounds[rule.passage_chars :] = np.minimum.accumulate(bounds[rule.passage_chars :])
    return bounds.take(item_lengths, mode="clip")


def _index_items(
    items: list[Row], folding: CharNormalizer, rule: LeakRule
) -> _ItemIndex:
    chars, offsets, _ = _normalize_texts(
        pa.array([item.text for item in items], pa.binary()), folding
    )
    eligible_items = []
    for item, start, end in zip(items, offsets, offsets[1:]):
        if end > start and chars[end - 1] == SPACE:
            end -= 1
        if end - start >= rule.min_item_chars:
            eligible_items.append((item.item_id, start, end - start))
    item_ids, starts, lengths = np.array(eligible_items, np.int64).reshape(-1, 3).T

    n_grams = lengths - rule.q + 1
    item_indices = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(n_grams))
    item_positions = arrays.concat_ranges(np.zeros_like(starts), n_grams)
    slot_bits = min(len(item_positions).bit_length() + 4, 23)
    hashes = arrays.window_hashes(chars, rule.q)[starts[item_indices] + item_positions]
    slots = (hashes >> (64 - slot_bits)).astype(int)
    slot_sizes = np.bincount(slots, minlength=1 << slot_bits)
    slot_order = np.argsort(slots)
    return _ItemIndex(
        chars,
        item_ids,
        starts,
        lengths,
        _min_shared_qgrams(lengths, rule),
        slot_shift=64 - slot_bits,
        slot_used=slot_sizes > 0,
        slot_offsets=arrays.lengths_to_offsets(slot_sizes).astype(np.int32),
        gram_hashes=hashes[slot_order],
        gram_items=item_indices[slot_order].astype(np.int32),
        gram_places=item_positions[slot_order].astype(np.int32),
    )


def _iter_qgram_hits(
    text: np.ndarray, index: _ItemIndex, rule: LeakRule
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield overlapping batches of q-gram hits: text positions, item indices and item positions."""
    hashes = arrays.window_hashes(text, rule.q)
    slots = (hashes >> index.slot_shift).view(np.int64)
    positions = np.flatnonzero(
        index.slot_used.take(slots) & (text[: len(slots)] != _PADDING)
    )
    slot_starts = index.slot_offsets.take(slots := slots.take(positions))
    n_hits = index.slot_offsets.take(slots + 1) - slot_starts
    for start, stop in arrays.split_by_weight(n_hits, _HIT_BATCH_SIZE):
        batch = slice(start, positions.searchsorted(positions[stop - 1] + rule.reach))
        hit_positions = positions[batch].repeat(n_hits[batch])
        grams = arrays.concat_ranges(slot_starts[batch], n_hits[batch])
        matches = np.flatnonzero(
            hashes.take(hit_positions) == index.gram_hashes.take(grams)
        )
        grams = grams.take(matches)
        yield hit_positions.take(matches), index.gram_items.take(
            grams
        ), index.gram_places.take(grams)


def _iter_seeds(
    text: np.ndarray, index: _ItemIndex, rule: LeakRule
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of hits that start an exact match in a band meeting the q-gram threshold.

    Later hits in the same exact match are skipped because they would produce duplicate alignments.
    """
    n_bands = (len(text) + len(index.chars)) // rule.band_step + 3
    for positions, items, item_positions in _iter_qgram_hits(text, index, rule):
        diagonals = positions - item_positions + len(index.chars)
        half_band_keys = items * np.int64(n_bands) + diagonals // rule.band_step
        unique_keys, counts = np.unique(half_band_keys, return_counts=True)
        is_adjacent = np.diff(unique_keys) == 1
        prev_counts = np.append(0, counts[:-1] * is_adjacent)
        next_counts = np.append(counts[1:] * is_adjacent, 0)
        thresholds = index.grams_needed.take(unique_keys // n_bands)
        candidate_keys = unique_keys[
            counts + np.maximum(prev_counts, next_counts) >= thresholds
        ]

        prev_chars = index.chars.take(index.starts.take(items) + item_positions - 1)
        seeds = np.flatnonzero(
            (item_positions == 0) | (text.take(positions - 1) != prev_chars)
        )
        seeds = seeds[
            arrays.find_sorted(candidate_keys, half_band_keys.take(seeds)) >= 0
        ]
        for start, end in arrays.split_by_weight(
            np.full(len(seeds), 2 * rule.band_step), _CELL_BATCH_SIZE
        ):
            yield positions[seeds[start:end]], items[seeds[start:end]], item_positions[
                seeds[start:end]
            ]


def _extend_seeds(
    text: np.ndarray,
    item_chars: np.ndarray,
    origins: np.ndarray,
    max_lengths: np.ndarray,
    direction: int,
    max_edits: int,
) -> np.ndarray:
    """Return the extension lengths in ``item_chars`` and ``text`` for each edit count and seed.

    Runs a banded alignment from ``origins`` in the given ``direction``. Each extension stops when
    it exceeds ``max_edits`` or reaches its ``max_lengths`` limit in ``item_chars``.
    """
    width = 2 * max_edits + 1
    edit_cutoff = max_edits + 1
    diagonals = np.arange(width)[:, None]
    steps = direction * np.arange(width + _ROW_BATCH_SIZE - 1)[:, None]
    active = np.flatnonzero(max_lengths)
    row_offset = 0
    # Each cell packs ``edits * width + diagonal``, so a single minimum tracks both values.
    cell_type = np.min_scalar_type(
        (5 * edit_cutoff + _ROW_BATCH_SIZE) * (width + 1)
    ).type
    cells = (
        np.where(diagonals < max_edits, edit_cutoff, diagonals - max_edits) * width
        + diagonals
    )
    cells = cells.astype(cell_type).repeat(len(active), 1)
    last_rows, best_cells = (
        np.zeros((edit_cutoff + 1) * len(max_lengths), dtype)
        for dtype in (np.int32, cell_type)
    )
    while len(active):
        item_starts, text_starts = origins.take(active, 1) + direction * row_offset
        item_window = item_chars.take(
            item_starts + steps[:_ROW_BATCH_SIZE], mode="clip"
        )
        text_window = text.take(
            text_starts - direction * max_edits + steps, mode="clip"
        )
        remaining = max_lengths.take(active) - row_offset
        for row in range(_ROW_BATCH_SIZE):
            prev_cells = cells
            cells = cells + (
                text_window[row : row + width] != item_window[row]
            ) * cell_type(width)
            np.minimum(cells[:-1], prev_cells[1:] + (width - 1), out=cells[:-1])
            for gap in (1 << power for power in range(max_edits.bit_length())):
                np.minimum(
                    cells[gap:], cells[:-gap] + gap * (width + 1), out=cells[gap:]
                )
            best = cells.min(0)
            edits = np.where(
                row < remaining, np.minimum(best // width, edit_cutoff), edit_cutoff
            )
            flat_indices = edits.astype(np.int64) * len(max_lengths) + active
            last_rows[flat_indices], best_cells[flat_indices] = (
                row_offset + row + 1,
                best,
            )
        still_active = np.flatnonzero(edits < edit_cutoff)
        active = active.take(still_active)
        cells = cells.take(still_active, 1)
        row_offset = row_offset + _ROW_BATCH_SIZE
    extension_lengths = np.stack(
        [last_rows, (last_rows + best_cells % width - max_edits).clip(0)]
    )
    return extension_lengths.reshape(2, edit_cutoff + 1, -1)[:, :edit_cutoff]


def _align_seeds(
    text: np.ndarray, index: _ItemIndex, rule: LeakRule, seeds: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return the position, item ID, start, end and minimum edit distance of each seed in a leak."""
    positions, items, item_positions = seeds
    origins = np.stack([index.starts[items] + item_positions, positions])
    lengths = index.lengths[items]
    left = _extend_seeds(
        text, index.chars, origins - 1, item_positions, -1, rule.max_edits
    )
    right = _extend_seeds(
        text, index.chars, origins, lengths - item_positions, 1, rule.max_edits
    )
    min_lengths = np.minimum(lengths, rule.passage_chars)
    candidates = np.flatnonzero(left[0].max(0) + right[0].max(0) >= min_lengths)

    # Axis 0 of ``edits`` is the edit count left of the seed; axis 1 is the count to its right.
    left = left[:, :, None, candidates]
    right = right[:, None, :, candidates]
    edits = np.indices((rule.max_edits + 1, rule.max_edits + 1, 1)).sum(0)
    passage_lengths = left[0] + right[0]
    is_leak = (passage_lengths >= min_lengths[candidates]) & (
        edits <= rule.budgets(passage_lengths)
    )
    starts = positions[candidates] - (left[1] * is_leak).max((0, 1))
    ends = positions[candidates] + (right[1] * is_leak).max((0, 1))
    min_edits = np.where(is_leak, edits, edits.max()).min((0, 1))
    alignments = np.stack(
        [
            positions[candidates],
            index.item_ids[items[candidates]],
            starts,
            ends,
            min_edits,
        ]
    )
    return alignments[:, is_leak.any((0, 1))]


def _find_leaks_in_batch(
    shared_index: Broadcast, folding: CharNormalizer, rule: LeakRule, texts: pa.Array
) -> pa.Array:
    index = _ItemIndex(*shared_index.value)
    chars, offsets, source_positions = _normalize_texts(texts, folding)
    text = np.insert(chars, offsets.repeat(rule.reach), _PADDING)
    padding_starts = offsets + rule.reach * np.arange(len(offsets))

    leaks: dict[tuple[int, int], tuple[int, int, int]] = {}
    for seeds in _iter_seeds(text, index, rule):
        positions, *alignments = _align_seeds(text, index, rule, seeds)
        rows = padding_starts.searchsorted(positions, "right") - 1
        for row, item_id, start, end, edits in zip(rows, *alignments):
            ends = np.array([start, end - 1]) - padding_starts[row] - rule.reach
            first, last = source_positions[offsets[row] : offsets[row + 1]].take(
                ends, mode="clip"
            )
            key, new = (row, item_id), (first, last + 1, edits)
            old = leaks.get(key, new)
            leaks[key] = min(old[0], new[0]), max(old[1], new[1]), min(old[2], new[2])

    table = np.array(
        [key + leak for key, leak in sorted(leaks.items())], np.int64
    ).reshape(-1, 5)
    rows, item_ids, starts, ends, edits = table.T
    leak_structs = arrays.struct_array(
        item_id=item_ids, start=starts, end=ends, edits=edits
    )
    return arrays.list_array(leak_structs, rows, len(texts))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int, materialize: Materializer
) -> Iterator[list[Row]]:
    item_id = F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("item_id")
    items = materialize(benchmark.select(item_id, to_utf8_bytes("text")).distinct())
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes + 1
    for block in range(n_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        ).collect()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the ``benchmark`` items found in each ``text``.

    Matching ignores case, punctuation and spacing. Each leak has the ``item_id``, the ``start`` and
    ``end`` code point offsets of the span covering its matches, and the best match's ``edits``.

    Null texts in either input are treated as empty and never match, and a null ``item_id`` is
    reported as -1. Rows with null or duplicate IDs are each evaluated on their own text. Existing
    ``contaminated`` and ``leaks`` columns are overwritten.

    Args:
        block_bytes: Approximate size of the benchmark block broadcast for each scan of ``docs``.
    """
    normalizer, leak_dfs = CharNormalizer(), []
    with workspace() as materialize:
        for items in _iter_benchmark_blocks(benchmark, block_bytes, materialize):
            broadcast_index = docs.sparkSession.sparkContext.broadcast(
                tuple(_index_items(items, normalizer, rule))
            )
            search_udf = make_sliced_udf(
                partial(_find_leaks_in_batch, broadcast_index, normalizer, rule),
                _LEAKS_SCHEMA,
            )
            block_leaks = docs.select(
                row_key().alias("row"), search_udf(to_utf8_bytes("text")).alias("leaks")
            )
            leak_dfs.append(
                materialize(block_leaks.select("row", F.explode("leaks").alias("leak")))
            )
            broadcast_index.destroy()
        leaks_by_row = reduce(DataFrame.union, leak_dfs).groupBy("row")
        leaks_by_row = store(
            leaks_by_row.agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
        )

    joined, lookup_col = join_lookup(docs, row_key(), broadcast_if_small(leaks_by_row))
    leaks = F.coalesce(f"{lookup_col}.leaks", F.array().cast(_LEAKS_SCHEMA))
    return joined.withColumns(
        {"contaminated": F.col(lookup_col).isNotNull(), "leaks": leaks}
    ).drop(lookup_col)

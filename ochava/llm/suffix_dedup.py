"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a string of ``length`` bytes, and its *anchor* is its minimizer: the fixed-width
substring with the smallest hash. Equal windows have equal anchors, so sharding by anchor misses no
duplicates. A *fragment* is a run of windows that share one occurrence of an anchor.

1. Shuffle only the anchors first. Text around an anchor that occurs once cannot be a duplicate.
2. Extract the other fragments and deduplicate them before the shuffle, keeping the earliest.
3. Split skewed anchors (those with many distinct fragments) by re-fragmenting with a wider anchor.
4. Use each shard's suffix array and LCP array to find the first occurrence of each window.
5. Remove the bytes of every other window in the fragments from step 2, as these are duplicates.

Hashes are used only for partitioning. Window equality is always decided by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.llm import arrays
from ochava.llm.frames import (
    Materializer,
    join_lookup,
    make_sliced_udf,
    row_key,
    store,
    to_utf8_bytes,
    with_struct_fields,
    workspace,
)
from ochava.llm.induced_sort import build_plcp_array, build_suffix_array
from ochava.llm.repeats import find_duplicate_key_rows
from ochava.operators.lookup import broadcast_if_small

_POSITION_COLUMNS = ("doc_id", "tag", "start")
_FRAGMENTS_SCHEMA = "doc_id long, tag long, start long, anchor long, text binary"
_RUNS_SCHEMA = "doc_id long, tag long, start long, end long"
_RESULT_SCHEMA = (
    "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
)

# Windows hashed per block, small enough for the arrays to stay in the CPU cache.
_BLOCK_SIZE = 1 << 15
_POSITION_BITS = 24


class _Fragments(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def where(self, mask: np.ndarray) -> "_Fragments":
        return _Fragments(*(column[mask] for column in self))

    def anchored_in(self, anchors: pa.Array) -> "_Fragments":
        sorted_anchors = np.sort(anchors.flatten().to_numpy())
        return self.where(arrays.find_sorted(sorted_anchors, self.anchor) >= 0)


def _find_minimizer_positions(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``span`` hashes."""
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & (1 << _POSITION_BITS) - 1).view(np.int64)


def _find_fragments(
    data: np.ndarray, offsets: np.ndarray, length: int, width: int
) -> _Fragments:
    """Split a batch of texts into fragments, with start offsets relative to ``data``."""
    n_windows = max(len(data) - length + 1, 0)
    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = is_start[stops] = is_start[::_BLOCK_SIZE] = True
    is_start = is_start[:n_windows]
    anchors = [np.empty(0, np.uint64)]
    for pos in range(0, n_windows, _BLOCK_SIZE):
        hashes = arrays.window_hashes(data[pos : pos + _BLOCK_SIZE + length - 1], width)
        minimizer_pos = _find_minimizer_positions(hashes, length - width + 1)
        is_start[pos + 1 : pos + _BLOCK_SIZE] |= minimizer_pos[1:] != minimizer_pos[:-1]
        anchors.append(hashes[minimizer_pos[is_start[pos : pos + _BLOCK_SIZE]]])
    starts = np.flatnonzero(is_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    windows = np.diff(starts, append=n_windows)
    fragments = _Fragments(
        rows, starts, windows, np.concatenate(anchors).view(np.int64)
    )
    return fragments.where(starts < stops[rows])


def _find_repeated_anchors(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Return the ``anchors`` of each ``doc_id`` that occur more than once in the corpus."""

    def extract_anchors(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        fragments = _find_fragments(*arrays.byte_view(batch["text"]), length, width)
        return {
            "key": fragments.anchor,
            "doc_id": batch["doc_id"].to_numpy()[fragments.row],
        }

    repeated = find_duplicate_key_rows(
        texts.select("doc_id", "text"), extract_anchors, "key long, doc_id long"
    )
    return repeated.groupBy("doc_id").agg(F.collect_set("key").alias("anchors"))


def _deduplicate_fragments(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Return the earliest occurrence of each fragment, filtered by ``anchors`` if present."""

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            data, offsets = arrays.byte_view(batch["text"])
            fragments = _find_fragments(data, offsets, length, width)
            if "anchors" in batch.column_names:
                fragments = fragments.anchored_in(batch["anchors"])
            position = {
                name: batch[name].to_numpy()[fragments.row]
                for name in _POSITION_COLUMNS
            }
            position["start"] += fragments.start - offsets[fragments.row]
            sizes = fragments.windows + length - 1
            content = data[arrays.concat_ranges(fragments.start, sizes)]
            text = arrays.binary_array(content, arrays.lengths_to_offsets(sizes))
            yield pa.record_batch(
                {**position, "anchor": fragments.anchor, "text": text}
            )

    grouped = texts.mapInArrow(extract_fragments, _FRAGMENTS_SCHEMA).groupBy(
        "anchor", "text"
    )
    return grouped.agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("place")).select(
        "place.*", "anchor", "text"
    )


def _split_skewed_anchors(
    fragments: DataFrame,
    length: int,
    widths: list[int],
    skew_threshold: int,
    materialize: Materializer,
) -> DataFrame:
    """Re-split the fragments of skewed anchors using wider anchors, up to a full window."""
    parts = []
    for width in widths:
        skewed_anchors = materialize(
            fragments.groupBy("anchor").count().where(F.col("count") > skew_threshold)
        )
        if skewed_anchors.isEmpty():
            break
        skewed_anchors = broadcast_if_small(skewed_anchors)
        parts.append(fragments.join(skewed_anchors, "anchor", "left_anti"))
        skewed_fragments = fragments.join(skewed_anchors, "anchor", "left_semi")
        fragments = materialize(_deduplicate_fragments(skewed_fragments, length, width))
    return reduce(DataFrame.unionByName, parts, fragments)


def _find_first_occurrences(
    fragments: DataFrame, length: int, n_shards: int
) -> DataFrame:
    """Return the ``[start, end)`` runs of windows that have no earlier occurrence."""

    def search_shard(shard: pa.Table) -> pa.Table:
        # Sort so that the earliest occurrence of each window has the lowest offset.
        shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        data, offsets = arrays.byte_view(shard["text"].combine_chunks())
        text = np.append(
            np.insert(data.astype(np.uint16) + 2, offsets[1:], 1), np.uint16(0)
        )
        offsets = offsets + np.arange(len(offsets))

        suffix_array = build_suffix_array(text)
        is_new_window = build_plcp_array(text, suffix_array)[suffix_array] < length
        is_first = np.zeros(len(text), bool)
        is_first[np.minimum.reduceat(suffix_array, np.flatnonzero(is_new_window))] = (
            True
        )
        is_first[offsets[1:, None] - np.arange(1, length + 1)] = is_first[-1] = False

        starts, ends = arrays.find_true_runs(is_first)
        rows = np.searchsorted(offsets, starts, "right") - 1
        position = {name: shard[name].to_numpy()[rows] for name in _POSITION_COLUMNS}
        position["start"] += starts - offsets[rows]
        return pa.table({**position, "end": position["start"] + ends - starts})

    shard = F.pmod(F.xxhash64("anchor"), n_shards).alias("shard")
    return (
        fragments.select(shard, *_POSITION_COLUMNS, "text")
        .groupBy("shard")
        .applyInArrow(search_shard, _RUNS_SCHEMA)
    )


def _align_to_char_boundaries(
    data: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    """Move positions off UTF-8 continuation bytes, in the direction of ``step``."""
    is_continuation = np.append(data >> 6 == 2, False)
    for _ in range(3):
        positions = positions + step * is_continuation[positions]
    return positions


def _remove_duplicate_spans(
    length: int,
    width: int,
    whole: bool,
    texts: pa.Array,
    tags: pa.Array,
    notes: pa.Array,
) -> pa.Array:
    data, offsets = arrays.byte_view(texts)
    anchors, first_runs = notes.flatten()
    candidates = _find_fragments(data, offsets, length, width).anchored_in(anchors)
    candidates = candidates.where(
        notes.is_valid().to_numpy(zero_copy_only=False)[candidates.row]
    )
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[arrays.concat_ranges(candidates.start, candidates.windows)] = True
    first_tags, starts, ends = (
        field.to_numpy() for field in first_runs.flatten().flatten()
    )
    rows = np.repeat(
        np.arange(len(texts)), first_runs.value_lengths().fill_null(0).to_numpy()
    )
    tag_matches = first_tags == tags.to_numpy()[rows]
    is_duplicate[
        arrays.concat_ranges(
            (offsets[rows] + starts)[tag_matches], (ends - starts)[tag_matches]
        )
    ] = False

    starts, ends = arrays.find_true_runs(is_duplicate)
    rows, ends = np.searchsorted(offsets, starts, "right") - 1, ends + length - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows, starts, ends = (
        rows[is_new_span],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
    )
    if whole:
        starts, ends = _align_to_char_boundaries(
            data, starts, 1
        ), _align_to_char_boundaries(data, ends, -1)
        rows, starts, ends = (column[starts < ends] for column in (rows, starts, ends))

    removed = arrays.concat_ranges(starts, ends - starts)
    spans = arrays.struct_array(start=starts - offsets[rows], end=ends - offsets[rows])
    kept_bytes = arrays.binary_array(
        np.delete(data, removed), offsets - removed.searchsorted(offsets)
    )
    return arrays.struct_array(
        removed_spans=arrays.list_array(spans, rows, len(texts)), kept_bytes=kept_bytes
    )


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    shard_fragments: int = 4_000,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset in the UTF-8 ``text``. Substrings
    never cross documents, may overlap, and are matched against the original input. Adds or replaces
    ``removed_spans`` (the maximal removed runs, as byte offsets) and ``kept_bytes``.

    Null text is treated as empty. Rows with a null id keep their text and do not affect other rows.
    Rows with the same id and text count as one document and get the same result; different texts
    with the same id are ordered by hash.

    Args:
        whole_characters: Shrink spans to character boundaries so the output stays valid UTF-8.
        shard_fragments: Average fragments per suffix array, each under ``2 * length`` bytes.
    """
    if not 4 <= length <= 1 << 20:
        raise ValueError("length must be from 4 bytes to a mebibyte")
    width, *skew_widths = length * 8 // 25, length * 21 // 25, length
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        row_key()["tag"].alias("tag"),
        F.lit(0).cast("long").alias("start"),
        to_utf8_bytes("text"),
    )
    with workspace() as materialize:
        anchors = materialize(_find_repeated_anchors(texts, length, width))
        fragments = materialize(
            _deduplicate_fragments(texts.join(anchors, "doc_id"), length, width)
        )
        n_shards = fragments.count() // shard_fragments + 1
        fragments = _split_skewed_anchors(
            fragments, length, skew_widths, shard_fragments // 2, materialize
        )
        first_runs = _find_first_occurrences(fragments, length, n_shards).groupBy(
            "doc_id"
        )
        first_runs = first_runs.agg(
            F.collect_list(F.struct("tag", "start", "end")).alias("firsts")
        )
        lookup = store(anchors.join(first_runs, "doc_id", "left"))

    joined, lookup_col = join_lookup(docs, F.col("doc_id"), lookup)
    dedup_udf = make_sliced_udf(
        partial(_remove_duplicate_spans, length, width, whole_characters),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(
        joined, dedup_udf(to_utf8_bytes("text"), row_key()["tag"], lookup_col)
    ).drop(lookup_col)

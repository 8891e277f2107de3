"""NumPy views of Arrow batches and hashing utilities shared by the text operators.

A ragged array is a pair ``(values, offsets)``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Temporary arrays use a few dozen times as much memory.
SLICE_BYTES = 1 << 20

# Constants from the SplitMix64 generator; all are odd.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def split_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Split into consecutive index ranges, each at most ``target_weight`` plus its last item."""
    chunk_ids = lengths_to_offsets(weights)[:-1] // target_weight
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(weights)]
    )


def iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about :data:`SLICE_BYTES` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in split_by_weight(sizes, SLICE_BYTES):
            yield batch.slice(start, end - start)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group ``values`` into one list per row. ``row_indices`` must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ``(row, code)`` pairs as arrays of rows, codes and counts."""
    n_codes = int(codes.max(initial=0)) + 1
    pairs, counts = np.unique(rows * n_codes + codes, return_counts=True)
    return *np.divmod(pairs, n_codes), counts


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute 64-bit polynomial rolling hashes over ``width`` values; the high bits mix best."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = values.astype(np.uint64)
    current_width = 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-current_width] * pow(_MIX_A, current_width, 1 << 64)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * _MIX_A + values[current_width:]
            current_width += 1
    return hashes * _GOLDEN


def sequence_hashes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each consecutive, non-empty sequence of 64-bit ``values``."""
    positions = concat_ranges(np.ones_like(lengths), lengths).view(np.uint64)
    return _mix_hash_bits(
        np.add.reduceat(
            _mix_hash_bits(values + positions * _GOLDEN),
            lengths_to_offsets(lengths)[:-1],
        )
    )


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return 64-bit word hashes with per-text offsets."""
    in_word = (data != 0x20) & (data - 0x09 > 4)
    # Insert a separator before each text so that words do not merge across text boundaries.
    text_starts = offsets[:-1]
    starts, ends = find_true_runs(np.insert(in_word, text_starts, False))
    padded = np.concatenate([np.insert(data, text_starts, 0), np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(
        np.zeros_like(starts), n_chunks
    )
    chunk_sizes = np.minimum(np.repeat(ends, n_chunks) - chunk_starts, 8).view(
        np.uint64
    )
    chunks = (uint64_windows[chunk_starts] << (64 - 8 * chunk_sizes)) + chunk_sizes
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return sequence_hashes(chunks, n_chunks), word_offsets

"""Build the suffix array of one shard by induced sorting (SA-IS: Nong, Zhang and Chan, 2009).

Texts are integer arrays terminated by a sentinel 0, which must not occur anywhere else.
"""

import numpy as np

from ochava.llm.arrays import lengths_to_offsets

_EMPTY = -1


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is smaller than the next (S-type) rather than larger (L-type)."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _append_to_buckets(
    suffix_array: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, text: np.ndarray
) -> None:
    """Insert ``suffixes``, in order, into the next free slot of their first symbol's bucket."""
    suffixes = suffixes.take(text.take(suffixes).argsort(kind="stable"))
    symbols = text.take(suffixes).astype(np.intp)
    slots = (
        heads.take(symbols) + np.arange(len(symbols)) - symbols.searchsorted(symbols)
    )
    suffix_array[slots] = suffixes
    heads[symbols] = slots + 1


def _induce_pass(
    suffix_array: np.ndarray, heads: np.ndarray, text: np.ndarray, type_mask: np.ndarray
) -> None:
    """Scan ``suffix_array`` once, inserting each suffix's predecessor if ``type_mask`` selects it.

    All slots up to the next empty one are final, so each such run is processed as one batch.
    """
    should_induce = np.append(False, type_mask[:-1])
    pos, lookahead = 0, 64
    while pos < len(suffix_array):
        batch = suffix_array[pos : pos + lookahead]
        min_index = batch.argmin()
        if batch[min_index] == _EMPTY:
            batch = batch[:min_index]
        pos = pos + len(batch)
        lookahead = 2 * len(batch) + 64
        _append_to_buckets(
            suffix_array, heads, batch.compress(should_induce.take(batch)) - 1, text
        )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from ``lms_positions``, then S-type from L-type."""
    bucket_sizes = np.bincount(
        2 * text.astype(np.intp) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)
    # Suffix 0 has no predecessor, so it is a safe placeholder for slots that the first scan skips.
    suffix_array = np.where(is_s_slot, 0, _EMPTY)
    _append_to_buckets(suffix_array, bucket_offsets[1::2].copy(), lms_positions, text)
    _induce_pass(suffix_array, bucket_offsets[:-1:2].copy(), text, ~is_s_type)
    suffix_array[1:][is_s_slot[1:]] = _EMPTY
    _induce_pass(suffix_array[::-1], len(text) - bucket_offsets[2::2], text, is_s_type)
    return suffix_array


def _common_prefix_lengths(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, limits: np.ndarray | None = None
) -> np.ndarray:
    """Return the common prefix lengths of distinct suffixes ``a`` and ``b``, capped at ``limits``."""
    lcp = np.zeros(len(a), np.intp)
    active, length = np.arange(len(a)), 0
    while len(active):
        is_equal = text[length:].take(a) == text[length:].take(b)
        if limits is not None:
            is_equal &= limits.take(active) > length
        matching = np.flatnonzero(is_equal)
        active = active.take(matching)
        a = a.take(matching)
        b = b.take(matching)
        length = length + 1
        lcp[active] = length
    return lcp


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of ``text`` in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.intp)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) positions in any order sorts the LMS substrings.
    initial_order = _induced_sort(text, is_s_type, lms_positions)
    sorted_lms = initial_order[is_lms[initial_order]]
    lms_indices = (np.cumsum(is_lms) - 1)[sorted_lms]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_indices] + 1
    lcp = _common_prefix_lengths(text, sorted_lms[1:], sorted_lms[:-1], lengths[1:])
    differs = (lengths[1:] != lengths[:-1]) | (lcp < lengths[1:])
    if not differs.all():
        reduced_text = np.empty(len(sorted_lms), np.min_scalar_type(differs.sum()))
        reduced_text[lms_indices] = lengths_to_offsets(differs)
        sorted_lms = lms_positions[build_suffix_array(reduced_text)]
    return _induced_sort(text, is_s_type, sorted_lms)


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in ``suffix_array``.

    Only irreducible positions are compared; every other value is the previous value minus one
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    prev_suffix = np.zeros(len(text), np.intp)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    prev_symbol = np.roll(text, 1)
    irreducible = np.flatnonzero((prev_symbol != prev_symbol[prev_suffix])[:-1])
    match_ends = np.arange(len(text))
    match_ends[irreducible] += _common_prefix_lengths(
        text, irreducible, prev_suffix[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(text))

"""Blocking keys for string similarity joins that avoid comparing every pair.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one intact and near its
original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Two strings within ``k`` edits thus
always share a key between :func:`segment_keys` of the shorter and :func:`probe_keys` of the longer.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _segment_key_sql(
    column: str, length_diff: int, segment: int, shift: int, max_edits: int
) -> str:
    length = f"(length({column}) - {length_diff})"
    start, end = (
        f"int({length} * {n} div {max_edits + 1})" for n in (segment, segment + 1)
    )
    return f"xxhash64({length}, {segment}, substr({column}, {start} + {shift + 1}, {end} - {start}))"


def segment_keys(column: str, max_edits: int) -> Column:
    """Return one join key per segment of the string in ``column``."""
    keys = (
        _segment_key_sql(column, 0, segment, 0, max_edits)
        for segment in range(max_edits + 1)
    )
    return F.expr(f"array({', '.join(keys)})")


def probe_keys(column: str, max_edits: int) -> Column:
    """Return the segment keys that ``column`` could share with a shorter or equal-length string."""
    keys = (
        _segment_key_sql(column, length_diff, segment, shift, max_edits)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )
    return F.expr(f"array({', '.join(keys)})")


def typo_variant_hashes(text: Column) -> Column:
    """Hash every variant produced by one character deletion, duplication or transposition."""

    def hash_variants_at(position: Column) -> Column:
        prefix = F.left(text, position - 1)
        char = F.substr(text, position, F.lit(1))
        next_char = F.substr(text, position + 1, F.lit(1))
        suffix = F.substr(text, position + 2)
        edits = ([next_char], [char, char, next_char], [next_char, char])
        return F.array(*(F.xxhash64(F.concat(prefix, *edit, suffix)) for edit in edits))

    positions = F.sequence(F.lit(1), F.length(text))
    return F.array_distinct(F.flatten(F.transform(positions, hash_variants_at)))

"""Standardization of rooms, age, parking and condition. Results are never null."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ochava.functions.parsing import parse_integer, parse_number
from ochava.rules import UNKNOWN_AGE, UNSPECIFIED


def bucket_rooms(text: Column) -> Column:
    """Bucket rooms as the rounded count in [1, 10), ``10+`` in [10, 20], or else unspecified."""
    rooms = parse_number(text, "double")
    label = F.when(rooms >= 10, "10+").otherwise(F.floor(rooms + 0.5).cast("string"))
    return F.when(rooms.between(1, 20), label).otherwise(UNSPECIFIED)


def range_or_sentinel(
    text: Column, low: int = 0, high: int = 150, sentinel: int = UNKNOWN_AGE
) -> Column:
    """Parse an integer in ``[low, high]``, or return ``sentinel``. Defaults suit ages in years."""
    number = parse_integer(text)
    return F.when(number.between(low, high), number).otherwise(sentinel)


def parse_flag(text: Column) -> Column:
    """Return true for exactly ``tiene`` or ``1``, or for case-insensitive ``true``."""
    return F.coalesce(text.isin("tiene", "1") | (F.lower(text) == "true"), F.lit(False))


def map_synonyms(
    text: Column, labels: Mapping[str, str], default: str = UNSPECIFIED
) -> Column:
    """Look up the lowercased, untrimmed text in ``labels``, falling back to ``default``."""
    if not labels:
        return F.lit(default)
    lookup = F.create_map(*map(F.lit, chain.from_iterable(labels.items())))
    return F.coalesce(F.try_element_at(lookup, F.lower(text)), F.lit(default))

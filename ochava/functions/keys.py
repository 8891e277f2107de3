"""Deterministic keys derived from column values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(*cols: Column) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined by ``|``."""
    return F.md5(F.concat_ws("|", *(col.cast("string") for col in cols)))


def date_key(date_col: Column) -> Column:
    """Return a ``yyyyMMdd`` integer key that sorts chronologically."""
    return (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("bigint")


def month_label(date_col: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1

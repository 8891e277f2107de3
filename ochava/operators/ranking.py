"""Top-k row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit that also runs before the shuffle, so each task emits
    at most ``k`` rows per group, regardless of skew.
    """
    # Lead with a hash: sorting compares the first key's prefix first, and all URLs share a prefix.
    window = Window.partitionBy(F.xxhash64(*by), *by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= k
    )


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, by, order_by, 1, "_place").drop("_place")

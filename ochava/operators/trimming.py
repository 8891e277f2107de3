"""Percentile-based outlier trimming."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.operators.barriers import keep_where
from ochava.operators.lookup import as_lookup
from ochava.operators.quantiles import exact_quantiles


def group_percentile_bounds(
    df: DataFrame, value: str, by: Sequence[str], percentiles: tuple[float, float]
) -> DataFrame:
    """Compute the ``low`` and ``high`` percentiles of each group's non-null values."""
    low, high = percentiles
    return exact_quantiles(df, value, by, {"low": low, "high": high}).select(
        *by, "low", "high"
    )


def trim_by_group_percentile(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    percentiles: tuple[float, float],
    lookup: Callable[[DataFrame], DataFrame] = as_lookup,
) -> DataFrame:
    """Keep rows within their group's inclusive bounds, adding the bounds as ``low`` and ``high``.

    Rows with a null value or a null in their group key are dropped.

    Args:
        lookup: Prepares the bounds for the join. The default materializes them and broadcasts them
            if small; pass ``broadcast`` when the number of groups is known to be small.
    """
    bounds = lookup(group_percentile_bounds(df, value, by, percentiles))
    is_within_bounds = F.col(value).between(F.col("low"), F.col("high"))
    return keep_where(df.join(bounds, list(by)), is_within_bounds)

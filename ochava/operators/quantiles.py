"""Exact percentiles without collecting an entire group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one in-memory map. This module
builds a histogram with narrow logarithmic bins instead. Each group has few bins, so a cumulative
count locates the bins containing the target ranks, and only the values in those bins are sorted.

Percentile ``p`` of ``n`` values is at position ``p * (n - 1)``, with linear interpolation.
Positions are integers scaled by one million, so decimal input gives exact decimal percentiles and
floating-point error never excludes a value that equals a bound.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ochava.operators.lookup import as_lookup
from ochava.sources.scratch import materialize

# Bins per factor of e. Each bin is 0.4 percent wide, or 40,000 cents at 100,000 dollars.
RESOLUTION = 256
# Ratios are not limited to whole cents and cluster around 1, so they need narrower bins.
RATIO_RESOLUTION = 8192

_MILLION = 1_000_000
_MEDIAN = {"median": 0.5}


def value_bin_sql(column: str, resolution: int = RESOLUTION) -> str:
    """Build SQL for a number's logarithmic bin index. Bin order preserves value order."""
    value_sql = f"CAST({column} AS double)"
    return f"coalesce(floor(signum({value_sql}) * log1p(abs({value_sql})) * {resolution}), 0)"


def _scaled_rank_sql(probability: float) -> str:
    if not 0 <= probability <= 1:
        raise ValueError(f"a percentile lies between 0 and 1, got {probability}")
    return f"({round(probability * _MILLION)} * (value_count - 1))"


def _covers_quantile_sql(probability: float) -> str:
    """Build SQL that checks if a percentile depends on the ``_n`` values at offset ``_before``."""
    position = _scaled_rank_sql(probability)
    return f"((_before - 1) * {_MILLION} < {position} AND {position} < (_before + _n) * {_MILLION})"


def _assign_bins(values: DataFrame, resolution: int) -> DataFrame:
    return values.withColumn("_bin", F.expr(value_bin_sql("_value", resolution)))


def _unit_weight_values(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    return rows.select(*by, F.col(value).alias("_value"), F.lit(1).alias("_n"))


def _sum_bins(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return values.groupBy(*by, "_bin").agg(
        F.expr("sum(_n) AS _n"), F.expr("sum(double(_value) * _n) AS _sum")
    )


def _select_quantile_bins(
    bins: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    group_window = Window.partitionBy(*by).orderBy("_bin")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = bins.select(
        *by,
        "_bin",
        "_n",
        (F.sum("_n").over(group_window) - F.col("_n")).alias("_before"),
        F.sum("_n").over(full_window).alias("value_count"),
        F.sum("_sum").over(full_window).alias("value_sum"),
    )
    return ranked.where(
        " OR ".join(map(_covers_quantile_sql, set(probabilities.values())))
    ).drop("_n")


def _with_bin_key(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``_key``, a join key of bin and group. Using a struct makes the join null-safe."""
    return bins.withColumn("_key", F.struct("_bin", *by))


def _join_values_to_bins(
    values: DataFrame, keyed_bins: DataFrame, by: Sequence[str]
) -> DataFrame:
    return (
        _with_bin_key(values, by)
        .select("_key", "_value", "_n")
        .join(keyed_bins, "_key")
    )


def _count_values_in_bins(
    values: DataFrame, keyed_bins: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count the values in the given bins, filtering out all others before the shuffle."""
    matched = _join_values_to_bins(values, as_lookup(keyed_bins), by).drop("_key")
    return matched.groupBy(*matched.drop("_n").columns).agg(F.expr("sum(_n) AS _n"))


def _interpolate_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    bin_key: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Rank values within their bins and interpolate between those adjacent to each percentile."""
    bound_exprs, percentile_exprs = [], []
    for i, (name, probability) in enumerate(probabilities.items()):
        low, high = f"_low_{i}", f"_high_{i}"
        adjacent_value = (
            f"CASE WHEN {_covers_quantile_sql(probability)} THEN _value END"
        )
        fraction = f"CAST({_scaled_rank_sql(probability)} % {_MILLION} * 0.000001 AS decimal(6, 6))"
        bound_exprs += [
            f"min({adjacent_value}) AS {low}",
            f"max({adjacent_value}) AS {high}",
        ]
        interpolated = f"{low} + ({high} - {low}) * {fraction}"
        percentile_exprs.append(
            f"if({low} = {high}, {low}, {interpolated}) AS `{name}`"
        )

    bin_window = Window.partitionBy(*bin_key).orderBy("_value")
    return (
        counts.withColumn(
            "_before", F.expr("_before - _n") + F.sum("_n").over(bin_window)
        )
        .groupBy(*by, "value_count")
        .agg(*map(F.expr, ["max(value_sum) AS value_sum", *bound_exprs]))
        .select(*by, "value_count", "value_sum", *map(F.expr, percentile_exprs))
    )


def exact_quantiles(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rescan: bool = False,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Compute exact percentiles of ``value`` per group.

    Args:
        probabilities: Maps output column names to percentiles, from 0 (minimum) to 1 (maximum).
        rescan: Scan ``rows`` twice with minimal shuffling, which suits materialized,
            high-cardinality values. Otherwise, scan once and shuffle the counts of all distinct
            values, which suits input that is expensive to compute.
        resolution: Bins per factor of e. Affects how the work is distributed, not the result.

    Returns:
        One row per group that has a non-null value: the ``by`` columns, ``value_count``,
        ``value_sum`` as a double, and the percentiles.
    """
    values = _unit_weight_values(rows, value, by)
    if rescan:
        values = _assign_bins(values.where("_value IS NOT NULL"), resolution)
    else:
        # Drop nulls after counting: filtering first would evaluate every value twice.
        counts = values.groupBy(*by, "_value").agg(F.expr("count(_value) AS _n"))
        values = _assign_bins(counts.where("_n > 0"), resolution)

    bins = _with_bin_key(
        _select_quantile_bins(_sum_bins(values, by), by, probabilities), by
    )
    if rescan:
        return _interpolate_quantiles(
            _count_values_in_bins(values, bins, by), by, ["_bin", *by], probabilities
        )
    # The counts are ready before the bins, so without the hint Spark might broadcast the counts.
    return _interpolate_quantiles(
        _join_values_to_bins(values, bins.hint("shuffle_hash"), by),
        by,
        ["_key"],
        probabilities,
    )


def exact_median(
    rows: DataFrame, value: str, by: Sequence[str], **options
) -> DataFrame:
    """Compute the exact ``median`` per group using :func:`exact_quantiles`."""
    return exact_quantiles(rows, value, by, _MEDIAN, **options)


def overlapping_medians(
    rows: DataFrame,
    value: str,
    grain: Sequence[str],
    groups: Column,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Compute exact medians for overlapping groups, such as rolling windows or rollup levels.

    Rows are pre-aggregated into bins at the given grain, so only the bins are replicated per group.
    A second scan then fetches the values in the bins that contain a median.

    Args:
        grain: Columns that determine which groups a row belongs to.
        groups: Those groups, as an array of structs computed from the ``grain`` columns.

    Returns:
        The fields of each group, with its ``value_count``, ``value_sum`` and ``median``.
    """
    values = _assign_bins(
        _unit_weight_values(rows, value, grain).where("_value IS NOT NULL"), resolution
    )
    by = rows.select(F.inline(groups)).columns
    # Repartition by bin so the small histogram is exploded in parallel and aggregated locally.
    memberships = (
        _with_bin_key(materialize(_sum_bins(values, grain)), grain)
        .repartition(rows.sparkSession.sparkContext.defaultParallelism, "_bin")
        .select(F.col("_key").alias("_cell"), "_bin", "_n", "_sum", F.inline(groups))
    )
    group_bins = memberships.groupBy(*by, "_bin").agg(
        F.expr("sum(_n) AS _n"), F.expr("sum(_sum) AS _sum")
    )
    median_bins = as_lookup(
        _with_bin_key(_select_quantile_bins(group_bins, by, _MEDIAN), by)
    )
    source_bins = (
        _with_bin_key(memberships, by)
        .select("_key", "_cell")
        .join(median_bins, "_key")
        .drop("_key")
    )
    counts = _count_values_in_bins(
        values, source_bins.withColumnRenamed("_cell", "_key"), grain
    )
    return _interpolate_quantiles(counts, by, ["_bin", *by], _MEDIAN)


def running_totals(
    rows: DataFrame, by: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Replace each of ``sum_cols`` with its cumulative sum per group, ordered by ``order_col``.

    ``order_col`` must be numeric; tied rows get the same sum. Each bin is summed independently and
    offset by the preceding bins, so a group spans many tasks. Each column's group total is added as
    ``<column>_total``.
    """
    binned = rows.withColumn("_bin", F.expr(value_bin_sql(order_col)))
    join_key = F.struct(*by, "_bin").alias("_key")
    group_window = Window.partitionBy(*by).orderBy("_bin")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        binned.groupBy(*by, "_bin")
        .agg(*(F.sum(c).alias(c) for c in sum_cols))
        .select(
            join_key,
            *(
                (F.sum(c).over(group_window) - F.col(c)).alias(f"_before_{c}")
                for c in sum_cols
            ),
            *(F.sum(c).over(full_window).alias(f"{c}_total") for c in sum_cols),
        )
    )
    bin_window = Window.partitionBy("_key").orderBy(order_col)
    return (
        binned.select("*", join_key)
        .join(offsets.hint("shuffle_hash"), "_key")
        .withColumns(
            {c: F.col(f"_before_{c}") + F.sum(c).over(bin_window) for c in sum_cols}
        )
        .select(*rows.columns, *(f"{c}_total" for c in sum_cols))
    )

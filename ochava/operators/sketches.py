"""Single-pass, bounded-memory approximate aggregations using Spark's built-in sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# 2^14 registers take 8 KB and give a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14
# Number of salt buckets. With a million input partitions, each merges at most a thousand sketches.
_BRANCHES = 1024


def approximate_quantiles(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float = 0.00005,
) -> DataFrame:
    """Estimate percentiles per group; ranks may be off by ``rank_error`` times the group size."""
    estimates = quantile_estimates(
        F.col(value), list(probabilities.values()), rank_error
    )
    quantile_cols = (
        F.col("estimates")[i].alias(name) for i, name in enumerate(probabilities)
    )
    return (
        rows.groupBy(*by).agg(estimates.alias("estimates")).select(*by, *quantile_cols)
    )


def quantile_estimates(
    value: Column, probabilities: list[float], rank_error: float
) -> Column:
    """Build an aggregate that returns an array with one estimate per percentile."""
    return F.percentile_approx(
        value.cast("double"), probabilities, math.ceil(1 / rank_error)
    )


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch."""
    # Hashing first also counts the empty string, which the sketch itself would skip.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_PRECISION
    )


def group_with_salt(rows: DataFrame, *by: str) -> GroupedData:
    """Group by ``by`` and a partition-based salt, so no single task merges every sketch."""
    return rows.withColumn("_branch", F.spark_partition_id() % _BRANCHES).groupBy(
        "_branch", *by
    )


def column_cardinality(rows: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null_count`` and approximate distinct count."""
    summaries = (
        F.struct(
            F.count(name).alias("n"), distinct_sketch(F.col(name)).alias("sketch")
        ).alias(name)
        for name in rows.columns
    )
    entries = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum(F.col(name).n)).alias("non_null_count"),
            F.hll_sketch_estimate(F.hll_union_agg(F.col(name).sketch)).alias(
                "approx_distinct"
            ),
        )
        for name in rows.columns
    )
    return (
        group_with_salt(rows)
        .agg(*summaries)
        .agg(F.array(*entries).alias("entries"))
        .select(F.inline("entries"))
        .withColumn("approx_distinct", F.least("approx_distinct", "non_null_count"))
    )


def heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find non-null values in string columns that occur in at least ``min_share`` of all rows.

    There are no false negatives. Counts are off by at most ``0.1 * min_share`` of the rows, so
    values with a share as low as ``0.8 * min_share`` may also be returned.
    """
    max_error = min_share / 10
    # The frequent-items sketch has a maximum error of 3.5 / capacity times the row count.
    capacity = math.ceil(3.5 / max_error)
    max_items = math.ceil(1 / (min_share - 2 * max_error)) + 1
    sketches = (
        F.expr(f"approx_top_k_accumulate(`{name}`, {capacity})").alias(name)
        for name in columns
    )
    merged = F.expr(f"approx_top_k_combine(sketch, {capacity})")
    items = F.expr(f"approx_top_k_estimate(sketch, {max_items})")
    return (
        group_with_salt(rows)
        .agg(F.count("*").alias("_rows"), *sketches)
        .unpivot(["_rows"], list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("_rows").alias("_rows"), merged.alias("sketch"))
        .select(
            "column_name", "_rows", F.inline(items).alias("raw_value", "approx_count")
        )
        .where("raw_value IS NOT NULL")
        .where(F.col("approx_count") >= (min_share - max_error) * F.col("_rows"))
        .drop("_rows")
    )

"""Data profiling for any table: nulls, types, value frequencies, distributions and duplicates."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.functions.arithmetic import percent_of, quotient, round_half_up
from ochava.functions.literals import quote_sql_string
from ochava.operators.quantiles import exact_quantiles


def row_counts(
    tables: Mapping[tuple, DataFrame], labels: Sequence[str], count_col: str
) -> DataFrame:
    """Return each table's row count, with its key parts in the columns named by ``labels``."""
    counts = [
        df.agg(
            *(
                F.lit(part).alias(label)
                for label, part in zip(labels, key, strict=True)
            ),
            F.count("*").alias(count_col),
        )
        for key, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type and ``non_null_count``, plus the ``row_count``."""
    entries = ", ".join(
        f"struct({quote_sql_string(name)} AS column_name, {position} AS column_no,"
        f" {quote_sql_string(data_type)} AS data_type, count(`{name}`) AS non_null_count)"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    counts = df.selectExpr(f"array({entries}) AS entries", "count(*) AS row_count")
    return counts.select(F.inline("entries"), "row_count")


def null_profile(df: DataFrame) -> DataFrame:
    """Compute each column's ``null_count`` and ``pct_nulls`` in a single pass."""
    null_count = F.col("row_count") - F.col("non_null_count")
    return schema_profile(df).select(
        "column_name",
        null_count.alias("null_count"),
        percent_of(null_count, F.col("row_count"), 2).alias("pct_nulls"),
    )


def value_distribution(df: DataFrame, column: str, decimals: int = 2) -> DataFrame:
    """Return the count (``total``) and share (``pct``) of each ``raw_value``, including null."""
    row_count = df.agg(F.count("*")).scalar()
    counts = df.groupBy(F.col(column).alias("raw_value")).agg(
        F.count("*").alias("total")
    )
    return counts.withColumn("pct", percent_of(F.col("total"), row_count, decimals))


def frequent_values(df: DataFrame, column: str, min_pct: float) -> DataFrame:
    """Filter :func:`value_distribution` to values whose rounded share is at least ``min_pct``."""
    return value_distribution(df, column).where(F.col("pct") >= min_pct)


def grouped_summary(
    df: DataFrame, value: str, by: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's count, min, max, mean and exact percentiles, rounded to two decimals."""
    summary = exact_quantiles(df, value, by, {"min": 0, "max": 1, **percentiles})
    # A large group's true mean can fall just below a rounding tie, so only offset summation error.
    mean = quotient(F.col("value_sum"), F.col("value_count")) * (1 + 1e-14)
    summary = summary.withColumn("mean", F.round(mean, 2))
    return summary.select(
        *by,
        F.col("value_count").alias("count"),
        *(
            round_half_up(F.col(name)).alias(name)
            for name in ("min", "max", "mean", *percentiles)
        ),
    )


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).where("copies > 1")


def duplicate_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count duplicate keys (``groups``), their ``rows``, and the redundant rows (``surplus``)."""
    return _find_duplicate_keys(df, keys).agg(
        F.count("*").alias("groups"),
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("surplus"),
    )


def top_duplicates(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most duplicated keys, breaking ties by ascending key with nulls last."""
    order_by: list[Column] = [F.desc("copies"), *map(F.asc_nulls_last, keys)]
    return _find_duplicate_keys(df, keys).orderBy(*order_by).limit(k)

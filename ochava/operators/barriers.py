"""Optimizer and codegen barriers that speed up parsing without changing results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where``, but block predicate pushdown. Use on newly parsed columns.

    Spark pushes a filter below a projection by inlining the projected expressions, so a column is
    parsed again for every reference in the filter. There is no benefit, since a scan cannot
    evaluate such a predicate. A generator that emits zero or one row is not pushed down.
    """
    return rows.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )


def compile_apart(rows: DataFrame, column: str) -> DataFrame:
    """Insert a whole-stage codegen boundary before downstream uses of ``column``.

    Spark fuses a chain of projections into one Java method. The JVM does not JIT-compile methods
    over 8 KB, so they run interpreted at half the speed. A higher-order function breaks the chain.
    """
    return rows.withColumn(column, F.transform(F.array(column), lambda x: x)[0])

"""Unpivot measures so they can share one aggregation, then pivot the results back."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_measures(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Mapping[str, Column],
    name: str = "measure",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and measure, with ``id_cols``, measure name and value."""
    # Spark detects repeated uses of this plan and runs it only once, which it does not for unpivot.
    entries = (
        F.struct(F.lit(label).alias(name), column.alias(value))
        for label, column in measures.items()
    )
    return df.select(*id_cols, F.inline(F.array(*entries)))


def value_where(column: str, **label: str) -> Column:
    """Build an aggregate that selects ``column`` from the group's single row matching the label."""
    ((label_col, label_value),) = label.items()
    return F.max(F.when(F.col(label_col) == label_value, F.col(column)))

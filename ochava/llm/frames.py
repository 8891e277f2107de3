"""DataFrame helpers for operators that add columns to inputs with an arbitrary schema.

An added column replaces an input column of the same name; all others pass through untouched.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ochava.llm.arrays import iter_text_slices
from ochava.sources.scratch import materialize, materialized

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Materializer = Callable[[DataFrame], DataFrame]

# Overrides the caller's session config while a step is materialized.
_STEP_SPARK_CONF = {
    # Shuffle files only waste disk once the result is written to the shared scratch directory.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A skewed key can hold a third of all rows, so splitting it is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build an arbitrarily nested array or map literal, sent to the JVM as one JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def row_key() -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or reused across texts."""
    return F.struct("doc_id", F.xxhash64(to_utf8_bytes("text")).alias("tag"))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    struct_col = unique_column_name(rows, "fields")
    rows = rows.withColumn(struct_col, struct)
    field_names = rows.schema[struct_col].dataType.names
    return rows.withColumns(
        {name: F.col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def join_lookup(
    rows: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df`` on its first column, packing its other columns into a struct.

    Returns the joined DataFrame and the name of the struct column.
    """
    key_col = unique_column_name(rows, "key")
    struct_col = unique_column_name(rows, "found")
    lookup_key, *value_cols = lookup_df.columns
    packed_df = lookup_df.select(
        F.col(lookup_key).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    return (
        rows.join(packed_df, join_key == F.col(key_col), "left").drop(key_col),
        struct_col,
    )


def make_sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of about 1 MB of its first argument."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        return pa.concat_arrays(
            [func(*batch_slice.columns) for batch_slice in iter_text_slices([batch])]
        )

    # Nondeterministic, or Spark inlines the UDF into every filter on its result and runs it twice.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


def make_row_udf(func: Callable[..., tuple], schema_ddl: str) -> Callable[..., Column]:
    """Like :func:`make_sliced_udf`, but ``func`` maps one row's values to a ``schema_ddl`` tuple."""
    arrow_type = pa.struct(arrow_schema(schema_ddl))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return make_sliced_udf(apply_to_rows, schema_ddl)


@contextmanager
def _override_spark_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STEP_SPARK_CONF}
    try:
        for key, value in _STEP_SPARK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared scratch directory and clean up upstream shuffle files."""
    with _override_spark_conf(rows.sparkSession):
        return materialize(rows)


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a materializer like :func:`store` whose files are deleted when the context exits."""
    with ExitStack() as stack:

        def materialize_temp(rows: DataFrame) -> DataFrame:
            with _override_spark_conf(rows.sparkSession):
                return stack.enter_context(materialized(rows))

        yield materialize_temp


def with_prefix_sums(
    rows: DataFrame,
    order_by: Sequence[str],
    sums: dict[str, Column],
    group_by: Sequence[str] = (),
    keep: Materializer = store,
) -> DataFrame:
    """Add exclusive prefix ``sums`` per group, without moving a whole group to one partition.

    Rows are range-partitioned and materialized with ``keep``, so retries cannot change the
    partition boundaries. Each partition then computes its local running sums and adds the offset
    that its first group carries over from earlier partitions.
    """
    partitioned_df = rows.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = keep(partitioned_df)

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    join_key = F.struct("_range", *group_by)
    totals_df = partitioned_df.groupBy("_range", *group_by).agg(
        *(F.sum(v).alias(k) for k, v in sums.items())
    )
    offsets_df = totals_df.select(
        join_key.alias("piece"),
        sum_preceding(F.lit(1), group_by, ["_range"]).alias("_earlier_ranges"),
        *(
            sum_preceding(F.col(name), group_by, ["_range"]).alias(name)
            for name in sums
        ),
    )
    # Only a partition's first group can start earlier, so at most one row per partition is broadcast.
    joined_df, offset_col = join_lookup(
        partitioned_df, join_key, F.broadcast(offsets_df.where("_earlier_ranges > 0"))
    )
    prefix_sums = {
        name: F.coalesce(F.col(offset_col)[name], F.lit(0))
        + sum_preceding(value, ["_range", *group_by], order_by)
        for name, value in sums.items()
    }
    return joined_df.withColumns(prefix_sums).drop("_range", offset_col)

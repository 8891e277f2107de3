"""Read and write bucketed Parquet, so that joins on the bucket key avoid a shuffle.

Spark only supports bucketing through its catalog, so the path is temporarily registered as a table.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ochava.functions.literals import quote_sql_string


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"ochava_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    df: DataFrame, path: str, bucket_cols: Sequence[str], num_buckets: int
) -> None:
    """Write one Parquet file per bucket to an empty directory."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.repartition(num_buckets, *bucket_cols).write.bucketBy(
            num_buckets, *bucket_cols
        )
        writer.saveAsTable(table_name, "parquet", path=path)


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: str,
    bucket_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read :func:`write_buckets` output; ``bucket_cols`` and ``num_buckets`` must match it."""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet"
            f" CLUSTERED BY ({', '.join(bucket_cols)}) INTO {num_buckets} BUCKETS LOCATION {quote_sql_string(path)}"
        )
        return spark.table(table_name)

"""Helpers for joining aggregates and dimensions as lookup tables."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.sources.files import total_bytes
from ochava.sources.scratch import materialize

MAX_BYTES_SETTING = "spark.ochava.broadcast.maxBytes"
DEFAULT_MAX_BYTES = 16 * 1024 * 1024
MAX_ROWS = 1_000_000
# A sorted table can compress to one byte per row, so also check the row count above this size.
_SKIP_COUNT_MAX_BYTES = MAX_ROWS // 2


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a file-backed DataFrame is within the byte and row limits."""
    spark = df.sparkSession
    max_bytes = int(spark.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES)))
    size = total_bytes(spark, map(unquote, df.inputFiles()), max_bytes)
    is_small = size <= max_bytes and (
        size <= _SKIP_COUNT_MAX_BYTES or df.count() <= MAX_ROWS
    )
    return F.broadcast(df) if is_small else df


def as_lookup(summary: DataFrame) -> DataFrame:
    """Materialize a per-group aggregate for joining back to its source rows.

    A small aggregate is broadcast, which avoids shuffling the source rows. A large one is joined
    from storage, which lets adaptive query execution split a skewed key across tasks; it cannot do
    that when an aggregation feeds the join directly.
    """
    return broadcast_if_small(materialize(summary))

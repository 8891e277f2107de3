"""Pre-ingestion data quality audit of landing files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ochava.sources.landing import RESCUED, is_blank, parse_record
from ochava.sources.tables import SOURCE_COLUMNS


def audit_files(lines: DataFrame) -> DataFrame:
    """Report schema drift, malformed lines and duplicate content for each file.

    Files are fingerprinted by summing 120 bits of each numbered line's MD5, in two halves. The sums
    are order-independent, so files never need to be reassembled or sorted.

    Args:
        lines: DataFrame with ``file_name``, ``line_no`` (1-based) and ``line_text``.
    """
    line_text = F.col("line_text")
    is_data = (F.col("line_no") > 1) & ~is_blank(line_text)
    digest_sums = (
        F.sum(F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(19,0)"))
        for start in (1, 16)
    )
    file_stats = (
        lines.withColumn("digest", F.md5(F.concat_ws(":", "line_no", line_text)))
        .groupBy("file_name")
        .agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & parse_record(line_text)[RESCUED].isNotNull()).alias(
                "malformed_lines"
            ),
            F.struct(*digest_sums).alias("content"),
        )
        .withColumn("original", F.min("file_name").over(Window.partitionBy("content")))
    )
    headers = lines.where("line_no = 1").select(
        "file_name", F.split(line_text, ",").alias("names")
    )

    actual_columns = F.coalesce("names", F.array().cast("array<string>"))
    expected_columns = F.lit(list(SOURCE_COLUMNS))
    status = (
        F.when(actual_columns == expected_columns, "accepted")
        .when(
            F.sort_array(actual_columns) == F.sort_array(expected_columns), "reordered"
        )
        .otherwise("drifted")
    )
    return file_stats.join(headers, "file_name", "left").select(
        "file_name",
        status.alias("status"),
        F.size(F.array_except(expected_columns, actual_columns)).alias(
            "missing_columns"
        ),
        F.size(F.array_except(actual_columns, expected_columns)).alias(
            "unknown_columns"
        ),
        "data_lines",
        F.when(actual_columns == expected_columns, F.col("malformed_lines")).alias(
            "malformed_lines"
        ),
        F.nullif("original", "file_name").alias("copy_of"),
    )

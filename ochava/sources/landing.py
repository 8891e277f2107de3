"""Read and validate CSV files in the landing directory.

Files are read as text and parsed with ``from_csv`` using an explicit all-string schema. On schema
drift, Spark's CSV reader can only ignore the header, misaligning the columns, or fail the whole
load. Reading as text allows per-file validation while keeping large files splittable.

Spark ignores files whose names start with an underscore or a dot. Producers should escape those
names with :func:`landing_name`; any that arrive unescaped are reported by :func:`skipped_files`.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ochava.operators.lookup import as_lookup, broadcast_if_small
from ochava.sources.files import modification_times
from ochava.sources.scratch import materialize, materialized
from ochava.sources.tables import SOURCE_COLUMNS

HEADER = ",".join(SOURCE_COLUMNS)
RESCUED = "_rescued_data"

_RECORD_SCHEMA = ", ".join(f"{name} string" for name in (*SOURCE_COLUMNS, RESCUED))
# The CSV parser throws above this many fields, e.g. on a file with missing line breaks.
_PARSER_FIELDS = 20_000
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": RESCUED,
    "maxColumns": str(_PARSER_FIELDS),
}
_EXTRA_FIELDS_PATTERN = (
    rf'(?s)^((?:(?:"(?:[^"]++|"")*+")?[^,]*+,){{{len(SOURCE_COLUMNS)}}}).*'
)

# Hadoop's checksummed LocalFileSystem cannot open a file with a colon in its name.
_READER_OPTIONS = {
    "lineSep": "\n",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Track processed files by name indefinitely. By default the file source expires entries after a
# week and skips files more than a week older than the newest one.
_STREAM_OPTIONS = {"fileNameOnly": "true", "maxFileAge": f"{2**62}ms"}

_ESCAPED_PREFIX = "escaped-"
_PLAIN_NAME_PATTERN = re.compile(
    rf"(?!{_ESCAPED_PREFIX})[A-Za-z0-9][\w.-]*(?<!_)", re.ASCII
)
# Success markers, checksums and in-progress copies that Hadoop tools write alongside the data.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc|.*\._COPYING_")
_BYTE_ORDER_MARK = "\ufeff"


def landing_name(name: str) -> str:
    """Escape ``name`` as needed for Spark and any file system. Loads record the original name."""
    if _PLAIN_NAME_PATTERN.fullmatch(name):
        return name
    return _ESCAPED_PREFIX + quote(name, safe="").replace("_", "%5F")


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def parse_record(line: Column) -> Column:
    """Parse a CSV line into the source columns, setting ``_rescued_data`` on a bad field count."""
    truncated = F.regexp_replace(line, _EXTRA_FIELDS_PATTERN, "$1")
    parsable = F.when(F.octet_length(line) < _PARSER_FIELDS, line).otherwise(truncated)
    return F.from_csv(parsable, _RECORD_SCHEMA, _CSV_OPTIONS)


def _percent_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _with_file_metadata(df: DataFrame, windows_files: bool) -> DataFrame:
    # Spark percent-encodes file names in _metadata.
    name = _percent_decode(F.col("_metadata.file_name"))
    unescaped = F.coalesce(
        _percent_decode(F.substr(name, F.lit(len(_ESCAPED_PREFIX) + 1))), name
    )
    is_escaped = F.col("_metadata.file_name").startswith(_ESCAPED_PREFIX)
    return df.select(
        (F.rtrim("value", F.lit("\r")) if windows_files else F.col("value")).alias(
            "line"
        ),
        F.when(is_escaped, unescaped).otherwise(name).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(F.lit(not windows_files), F.col("_metadata.file_size")).alias(
            "exact_size"
        ),
    )


def _has_byte_order_mark(file_size: Column, line_bytes: Column) -> Column:
    """Detect a BOM by comparing file size with total line bytes, since Spark silently strips it."""
    is_compressed = F.col("source_file").rlike(
        r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
    )
    # The BOM is three bytes, and the last line may have no trailing newline.
    return (file_size - line_bytes).isin(2, 3).eqNullSafe(True) & ~is_compressed


def _line_bytes() -> Column:
    return F.sum(F.octet_length("line") + 1)


def read_lines(
    spark: SparkSession, directory: str, windows_files: bool = False
) -> DataFrame:
    """Read all lines in the landing directory, with their source file name and arrival time.

    Args:
        windows_files: Ignore byte order marks and trailing carriage returns.
    """
    return _with_file_metadata(
        spark.read.options(**_READER_OPTIONS).text(directory), windows_files
    )


def stream_lines(
    spark: SparkSession, directory: str, windows_files: bool = False, **options: str
) -> DataFrame:
    """Stream new files in the :func:`read_lines` format, passing ``options`` to the file source."""
    reader = spark.readStream.options(**_READER_OPTIONS, **_STREAM_OPTIONS, **options)
    return _with_file_metadata(reader.text(directory), windows_files)


def skipped_files(spark: SparkSession, directory: str) -> DataFrame | None:
    """List the hidden data files that Spark ignores as rejected files with a null ``line_count``.

    Returns ``None`` if there are no such files.
    """
    mtimes = modification_times(spark, directory, "[_.]*")
    names = [name for name in mtimes if not _METADATA_FILE_PATTERN.fullmatch(name)]
    columns = {
        "source_file": names,
        "arrived_at": pa.array(
            [mtimes[name] for name in names], pa.timestamp("ms", "UTC")
        ),
        "line_count": pa.nulls(len(names), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns)) if names else None


def read_numbered_lines(
    spark: SparkSession, directory: str, windows_files: bool = False
) -> DataFrame:
    """Read landing files as ``file_name``, ``line_no`` (1-based), ``arrived_at`` and ``line_text``.

    To avoid sorting files, lines are numbered within each input split and offset by the line counts
    of the preceding splits.
    """
    split_key = ["source_file", "split_start"]
    file_window = Window.partitionBy("source_file")
    lines = read_lines(spark, directory, windows_files)
    lines = materialize(lines.withColumn("at", F.monotonically_increasing_id()))
    running_count = F.sum("lines").over(file_window.orderBy("split_start"))
    has_bom = _has_byte_order_mark(
        F.col("exact_size"), F.sum("bytes").over(file_window)
    )
    offsets = (
        lines.groupBy(*split_key, "exact_size")
        .agg(
            F.count("*").alias("lines"),
            F.max("at").alias("last"),
            _line_bytes().alias("bytes"),
        )
        .select(
            *split_key,
            (running_count - F.col("last")).alias("shift"),
            has_bom.alias("marked"),
        )
    )
    bom_prefix = F.when(
        F.expr("marked AND at + shift = 1"), _BYTE_ORDER_MARK
    ).otherwise("")
    return lines.join(as_lookup(offsets), split_key).select(
        F.col("source_file").alias("file_name"),
        F.expr("at + shift AS line_no"),
        "arrived_at",
        F.concat(bom_prefix, "line").alias("line_text"),
    )


@dataclass(frozen=True)
class CheckedFiles:
    """Landing file lines and their per-file validation results."""

    lines: DataFrame
    verdicts: DataFrame

    def accepted(self) -> DataFrame:
        """Return the files that start with the expected header."""
        return self.verdicts.where("accepted")

    def rejected(self) -> DataFrame:
        """Return ``source_file``, ``arrived_at`` and ``line_count`` for each rejected file."""
        return self.verdicts.where("NOT accepted").select(
            "source_file", "arrived_at", "line_count"
        )

    def records(self) -> DataFrame:
        """Parse the non-blank lines after the header of each accepted file."""
        line = F.col("line")
        accepted_files = broadcast_if_small(self.accepted().select("source_file"))
        data_lines = self.lines.where((line != HEADER) & ~is_blank(line)).join(
            accepted_files, "source_file", "left_semi"
        )
        # Only line 1 is a header. Repeated headers are kept as data, like any other invalid row.
        header_array = F.array_repeat(
            F.lit(HEADER), (F.col("header_count") - 1).cast("int")
        )
        extra_headers = self.accepted().select(
            "source_file", F.explode(header_array).alias("line")
        )
        return (
            data_lines.select("source_file", "line")
            .unionByName(extra_headers)
            .select(parse_record(line).alias("record"), "line", "source_file")
            .select("record.*", "line", "source_file")
            .withColumn(RESCUED, F.when(F.isnotnull(RESCUED), line))
            .drop("line")
        )


@contextmanager
def check_files(lines: DataFrame) -> Iterator[CheckedFiles]:
    """Validate each file's header in a single pass, without parsing records.

    ``lines`` must come directly from :func:`read_lines` or :func:`stream_lines`, because a file's
    first line is identified by read order within its first input split.
    """
    is_header = F.col("line") == HEADER
    position = F.when(F.col("split_start") == 0, F.monotonically_increasing_id())
    starts_with_header = F.min("position").eqNullSafe(
        F.min(F.when(is_header, F.col("position")))
    )
    has_bom = _has_byte_order_mark(F.max("exact_size"), _line_bytes())
    validation_results = (
        lines.withColumn("position", position)
        .groupBy("source_file", "arrived_at")
        .agg(
            (starts_with_header & ~has_bom).alias("accepted"),
            F.count_if(is_header).alias("header_count"),
            F.count("*").alias("line_count"),
        )
    )
    with materialized(validation_results) as materialized_results:
        yield CheckedFiles(lines, materialized_results)

"""Write pages to sharded WARC archives and read them back.

Output is deterministic: file contents depend only on the pages and arguments, never on input
partitioning. Tasks write to a temporary path and rename on completion, so retries are idempotent.
Writing the manifest commits the archive, and readers open only the files it lists. Executors access
the folder through PyArrow file systems.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ochava.llm import warc_records
from ochava.llm.arrays import SLICE_BYTES, iter_text_slices
from ochava.llm.frames import (
    Materializer,
    arrow_schema,
    nested_literal,
    store,
    to_utf8_bytes,
    with_prefix_sums,
    workspace,
)
from ochava.llm.warc_records import Capture
from ochava.operators.lookup import broadcast_if_small
from ochava.sources.files import OwnedFolder, exists, make_folder, qualify_path

MANIFEST_NAME = "manifest"

# Approximate size of a record excluding its payload.
_HEADER_BYTES = 500

_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page long, last_page long"
_RECORDS_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string, "
    "payload_digest string, refers_to_record string, payload binary"
)

# A page's id and its compressed record.
_GzipMember = tuple[int | None, bytes]


def _assign_page_shard(
    index: DataFrame, n_shards: int, materialize: Materializer
) -> Column:
    """Range-partition page ids into shards of roughly equal byte size.

    Spark's own range bounds are sampled and therefore not deterministic.
    """
    sizes = index.select("page_id", "size")
    record_bytes = F.col("size") + _HEADER_BYTES
    shard_bytes = (sizes.agg(F.sum(record_bytes)).first()[0] or 0) // n_shards + 1
    offsets = with_prefix_sums(
        sizes, sizes.columns, {"at": record_bytes}, keep=materialize
    )
    shards = offsets.groupBy(F.expr(f"at div {shard_bytes}")).agg(F.min("page_id"))
    first_ids = sorted(
        {
            first_id
            for shard, first_id in shards.collect()
            if shard and first_id is not None
        }
    )
    steps = [1 << bit for bit in range(len(first_ids).bit_length(), -1, -1)]
    bounds = nested_literal(first_ids, "array<long>")

    def bisect(shard: Column, step: Column) -> Column:
        reaches_bound = F.get(bounds, shard + step - 1) <= F.col("page_id")
        return F.when(reaches_bound, shard + step).otherwise(shard)

    return F.aggregate(F.lit(steps), F.lit(0), bisect)


def _find_revisits(
    index: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return the ``original`` capture for each page with a duplicated payload."""
    by_digest = index.where(F.col("size") >= min_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    duplicates = index.join(
        broadcast_if_small(materialize(originals.where("n > 1"))), "digest"
    )
    return duplicates.select("page_id", "digest", "original")


def _iter_gzip_members(rows: Iterator[dict], date: str) -> Iterator[_GzipMember]:
    """Yield a compressed record per page. Rows must be sorted with each revisit marker first."""
    for _, group in groupby(rows, itemgetter("page_id", "digest")):
        original, previous = None, None
        for row in group:
            if row["original"] is not None:
                original = Capture(**row["original"])
                continue
            page = Capture(row["page_id"], row["url"])
            if previous is not None and previous.url == page.url:
                page = page._replace(copy=previous.copy + 1)
            yield page.page_id, warc_records.build_page_record(
                page, row["text"], original or page, date
            )
            previous = page


def _write_rolling_files(
    members: Iterator[_GzipMember], folder: str, shard: int, max_bytes: int, date: str
) -> Iterator[dict]:
    """Write a shard's records, rolling over at ``max_bytes``. Yield a manifest entry per file."""
    fs, root = FileSystem.from_uri(quote(folder, safe=":/@"))
    pending = next(members, None)
    for file_index in count():
        if pending is None:
            return
        name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
        warcinfo = warc_records.build_warcinfo_record(name, date)
        entry = {
            "file": name,
            "records": 0,
            "bytes": len(warcinfo),
            "first_page": pending[0],
        }
        checksum = hashlib.sha256(warcinfo)
        with fs.open_output_stream(temp_path, None, SLICE_BYTES) as stream:
            stream.write(warcinfo)
            while pending and (
                not entry["records"] or entry["bytes"] + len(pending[1]) <= max_bytes
            ):
                entry["last_page"], member = pending
                entry["records"] += 1
                entry["bytes"] += stream.write(member)
                checksum.update(member)
                pending = next(members, None)
        fs.move(temp_path, f"{root}/{name}")
        yield entry | {"sha256": checksum.hexdigest()}


def write_archive(
    pages: DataFrame,
    folder: str,
    n_shards: int | None = None,
    max_file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for each row's ``page_id``, ``url`` and ``html``, and return the manifest.

    Files and records are ordered by ``page_id``. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest (id, url) is the response and the rest are revisits.

    Null html becomes an empty payload and a null url becomes ``about:blank``. A null id sorts first
    and is omitted from the header. Duplicate rows each get a record, and other columns are ignored.
    Empty input produces an empty manifest. Raises ``FileExistsError`` if a manifest already exists.

    Args:
        n_shards: Number of write tasks. Defaults to the session's number of shuffle partitions.
        max_file_bytes: Maximum compressed file size. Only a single-page file may exceed it.
        date: The capture time of all records.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/{MANIFEST_NAME}"):
        raise FileExistsError(f"{folder} already holds an archive")
    make_folder(spark, folder)
    n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in iter_text_slices(batches) for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            for entry in _write_rolling_files(
                _iter_gzip_members(shard_rows, date),
                folder,
                shard,
                max_file_bytes,
                date,
            ):
                yield pa.RecordBatch.from_pylist([entry], schema)

    pages = pages.select(
        F.col("page_id").cast("long"), "url", to_utf8_bytes("html").alias("text")
    )
    pages = pages.withColumn("digest", F.unhex(F.sha2("text", 256)))
    with workspace() as materialize:
        index = materialize(
            pages.withColumn("size", F.length("text").cast("long")).drop("text")
        )
        # Union and sort the markers with the pages; a join would shuffle all payloads again.
        revisit_markers = _find_revisits(
            index, min_revisit_bytes, materialize
        ).withColumn("text", F.lit(b""))
        ordered = (
            pages.unionByName(revisit_markers, allowMissingColumns=True)
            .withColumn("shard", _assign_page_shard(index, n_shards, materialize))
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions(
                "page_id", "digest", F.col("original").isNull(), "url"
            )
        )
        manifest = materialize(ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA))
        staging_dir = OwnedFolder(
            spark, f"{folder}/{MANIFEST_NAME}-{uuid.uuid4().hex}.open"
        )
        manifest.orderBy("file").write.mode("append").json(staging_dir.path)
        staging_dir.move_to(f"{folder}/{MANIFEST_NAME}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive's files with their page counts, sizes, checksums and id ranges."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST_NAME}")


def _iter_page_rows(folder: str, file: str, expected_records: int) -> Iterator[dict]:
    fs, root = FileSystem.from_uri(quote(folder, safe=":/@"))
    with fs.open_input_stream(f"{root}/{file}", None) as raw, gzip.open(raw) as stream:
        for fields, payload in warc_records.parse_records(stream):
            if fields["WARC-Type"] == "warcinfo":
                continue
            expected_records -= 1
            page_id = fields.get(warc_records.PAGE_ID_FIELD)
            yield {
                "file": file,
                "record_id": fields["WARC-Record-ID"],
                "record_type": fields["WARC-Type"],
                "page_id": page_id and int(page_id),
                "url": fields["WARC-Target-URI"],
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                "refers_to_record": fields.get("WARC-Refers-To"),
                "payload": payload,
            }
    if expected_records:
        raise ValueError(f"{file} does not hold as many records as the manifest says")


def _read_files(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for row in _iter_page_rows(folder, entry["file"], entry["records"]):
            buffer.append(row)
            if (
                buffer_bytes := buffer_bytes + len(row["payload"] or row["record_id"])
            ) >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per page record, streaming each file. Fails on corrupt or missing records."""
    manifest = read_manifest(spark, folder)
    read_partition = partial(
        _read_files, qualify_path(spark, folder), arrow_schema(_RECORDS_SCHEMA)
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame, column: str = "payload") -> DataFrame:
    """Fill each revisit's ``column`` from its response, and add that page id as ``refers_to``."""
    records = store(records)
    response = F.struct("page_id", column).alias("response")
    responses = records.where("record_type = 'response'")
    targets = responses.select(F.col("record_id").alias("refers_to_record"), response)
    revisits = records.where("record_type = 'revisit'").join(
        targets, "refers_to_record", "left"
    )
    resolved = {
        column: F.col("response")[column],
        "refers_to": F.col("response.page_id"),
    }
    revisits = revisits.withColumns(resolved).drop("response")
    return responses.unionByName(revisits, allowMissingColumns=True)

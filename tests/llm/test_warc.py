import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException

from ochava.llm import queries
from ochava.llm.warc import read_archive, resolve_revisits, write_archive
from tests.llm.corpora import make_text, add_clashing_columns

# Synthetic pages. A third share the same payload, and one mimics the start of a WARC record.
PAGES = [(i, f"https://example.org/{i}", make_text(i % 3 and i, 60)) for i in range(90)]
PAGES += [
    (90, None, None),
    (91, "https://example.org/ñ\r\nX: y", ""),
    (92, "", "\r\n\r\nWARC/1.1\r\n"),
]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    return (
        archive_dir,
        write_archive(pages(spark, PAGES), str(archive_dir), 3, 6_000).collect(),
    )


def test_round_trip_preserves_all_pages(spark, archive):
    records = resolve_revisits(read_archive(spark, str(archive[0]))).collect()
    assert {row.page_id: row.payload.decode() for row in records} == {
        i: html or "" for i, _, html in PAGES
    }
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == {90: 91} | {i: 87 for i in range(0, 87, 3)}
    assert {row.url for row in records if row.page_id in (90, 91)} == {
        "about:blank",
        "https://example.org/%C3%B1%0D%0AX:%20y",
    }


def test_files_are_sorted_rotated_and_listed_in_manifest(archive):
    archive_dir, manifest = archive
    files = read_warc_files(archive_dir)
    manifest_entries = {row.file: (row.bytes, row.sha256) for row in manifest}
    assert manifest_entries == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert len({name[:11] for name in files}) == 3 < len(files)
    assert max(map(len, files.values())) <= 6_000
    decompressed = gzip.decompress(b"".join(files.values()))
    assert [int(i) for i in re.findall(rb"WARC-Page-ID: (\d+)", decompressed)] == list(
        range(len(PAGES))
    )
    assert decompressed.count(b"WARC-Type: warcinfo") == len(files)
    assert not list(archive_dir.glob("*.open"))


def test_rerun_after_crash_writes_identical_bytes(spark, archive, tmp_path):
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(
        b"left by a run that never committed"
    )
    write_archive(pages(spark, PAGES[::-1]).repartition(5), str(tmp_path), 3, 6_000)
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, PAGES), str(tmp_path))


def test_handles_edge_case_rows(spark, tmp_path):
    long_html = make_text("long", 200_000)
    rows = [
        (None, "u", long_html),
        (1, "u", long_html),
        (1, "u", long_html),
        (2, "u", "a"),
        (3, "u", "a"),
    ]
    pages_df = add_clashing_columns(pages(spark, rows), "text", "digest", "shard")
    write_archive(
        pages_df, str(tmp_path / "odd"), max_file_bytes=100, min_revisit_bytes=2
    )
    records = resolve_revisits(read_archive(spark, str(tmp_path / "odd"))).collect()
    actual = sorted(
        (row.page_id or 0, row.record_type, row.refers_to) for row in records
    )
    assert actual[:3] == [(0, "revisit", 1), (1, "response", None), (1, "revisit", 1)]
    assert actual[3:] == [(2, "response", None), (3, "response", None)]
    assert (
        len({row.record_id for row in records})
        == len({row.file for row in records})
        == 5
    )
    assert write_archive(pages(spark, []), str(tmp_path / "none")).collect() == []
    assert read_archive(spark, str(tmp_path / "none")).collect() == []


def test_read_raises_on_corrupt_record(spark, tmp_path):
    write_archive(pages(spark, [(1, "u", "the payload")]), str(tmp_path), 1)
    ((name, data),) = read_warc_files(tmp_path).items()
    # Deliberately corrupt the payload while keeping the gzip checksum valid.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"the pay", b"THE pay"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_query_reports_digest_for_every_page(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    payloads = {row.page_id: row.html.encode() for row in rows}
    assert {row[:3] for row in queries.archived_pages(spark, small_dir).collect()} == {
        (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        for page_id, data in payloads.items()
    }

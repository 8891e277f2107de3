"""Tests for streaming jobs across micro-batches, restarts and failures."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ochava import CleaningRules
from ochava.plans.views import MARKET_VIEW
from ochava.sources.extracts import read_silver, read_zone_rules, stream_bronze
from ochava.sources.snapshots import SnapshotStore
from ochava.sources.tables import BRONZE, FACT, REJECTED_FILES
from ochava.streaming import arrivals, duckdb_sql
from ochava.streaming.ads import LatestListings, ListingLifecycle, PriceChanges
from ochava.streaming.market import OutlierAlerts, WeeklyMarket
from ochava.streaming.state import KeyedTable
from tests.builders import (
    SETTINGS,
    make_bronze_df,
    collect_sorted_column,
    make_csv_line,
    make_df,
    write_landing_file,
)
from tests.comparison import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    LatestListings: duckdb_sql.LATEST_LISTINGS_SQL,
    PriceChanges: duckdb_sql.PRICE_CHANGES_SQL,
    ListingLifecycle: duckdb_sql.LIFECYCLE_EVENTS_SQL,
    WeeklyMarket: duckdb_sql.WEEKLY_MARKET_SQL,
    OutlierAlerts: duckdb_sql.OUTLIER_ALERTS_SQL,
}


def _remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between write and commit."""
    last_commit = max(
        Path(checkpoint_dir.removeprefix("file:"), "commits").glob("[0-9]*")
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def _write_deliveries(extracts_dir: str, stream_dir: Path, deliveries: slice) -> None:
    """Write a slice of the extract's deliveries to the stream's source directory as one file."""
    bronze = pq.read_table(f"{extracts_dir}/properties_bronze.parquet")
    timestamps = pc.unique(bronze["ingestion_timestamp"]).sort()[deliveries]
    target_dir = stream_dir / "properties_bronze.parquet"
    target_dir.mkdir(exist_ok=True)
    batch = bronze.filter(pc.is_in(bronze["ingestion_timestamp"], timestamps))
    pq.write_table(batch, target_dir / f"{deliveries.start}.parquet")


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_batching_restarts_and_replays_do_not_change_the_result(
    spark, awkward_dir, tmp_path, job
):
    zone_rules = read_zone_rules(spark, awkward_dir)
    silver_df = read_silver(spark, awkward_dir)
    job_dir = str(tmp_path / "job")
    for deliveries in (slice(0, 1), slice(1, 4), slice(4, 5), slice(5, None)):
        _write_deliveries(awkward_dir, tmp_path, deliveries)
        inputs = {
            WeeklyMarket: [zone_rules],
            OutlierAlerts: [zone_rules, silver_df],
        }.get(job, [])
        result_df = job(spark, job_dir, SETTINGS, *inputs).catch_up(
            stream_bronze(spark, str(tmp_path))
        )
        if deliveries.start == 1:
            _remove_last_commit(f"{job_dir}/checkpoint")
        # Outlier bounds are fixed on the first run, so later changes to silver have no effect.
        silver_df = silver_df.limit(0)
    assert_matches_sql(result_df, EXPECTED_SQL_BY_JOB[job], awkward_dir)


def test_crash_after_event_log_write_does_not_duplicate_events(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_stream():
        job = PriceChanges(spark, str(tmp_path), SETTINGS)
        return job.catch_up(stream_bronze(spark, awkward_dir))

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotStore, "commit", lambda *_: 1 / 0)
        run_stream()
    assert_matches_sql(run_stream(), duckdb_sql.PRICE_CHANGES_SQL, awkward_dir)


def test_event_log_rejects_duplicate_delivery(spark, tmp_path):
    job = ListingLifecycle(spark, str(tmp_path), SETTINGS)
    job.absorb(make_bronze_df(spark, {}), 0)
    with pytest.raises(Exception, match="out of order"):
        job.absorb(make_bronze_df(spark, {}), 1)
    assert collect_sorted_column(job.result(), "event_type") == ["listed"]


def test_late_row_is_counted_without_replacing_latest_record(spark, tmp_path):
    job = LatestListings(spark, str(tmp_path), SETTINGS)
    job.absorb(make_bronze_df(spark, {"id": "current"}), 0)
    job.absorb(make_bronze_df(spark, {"id": "behind", "fecha": "2025-12-01"}), 1)
    assert job.result().select("id", "sightings").collect() == [("current", 2)]


def test_appended_files_feed_the_bronze_streams(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = PriceChanges(spark, str(tmp_path / "job"), SETTINGS)
    for price in ("100", "80"):
        write_landing_file(landing_dir, f"{price}.csv", make_csv_line(precio=price))
        arrivals.append_on_arrival(warehouse, str(landing_dir)).awaitTermination()
        changes_df = job.catch_up(warehouse.stream(BRONZE))
    assert collect_sorted_column(changes_df, "price_ratio") == [0.8]


def test_running_stream_picks_up_bronze_overwrite(spark, warehouse, tmp_path):
    warehouse.create([BRONZE])
    for name in ("replaced", "first"):
        warehouse.overwrite(
            BRONZE, make_bronze_df(spark, {"id": name, "url": f"https:{name}"})
        )
    job = LatestListings(spark, str(tmp_path), SETTINGS)
    query = job.start(warehouse.stream(BRONZE), every="1 second")
    try:
        query.processAllAvailable()
        warehouse.overwrite(
            BRONZE, make_bronze_df(spark, {"id": "second", "url": "https:second"})
        )
        warehouse.append(
            BRONZE, make_bronze_df(spark, {"id": "third", "url": "https:third"}), 0
        )
        # Wait twice: the first call may return based on a file listing taken before the writes.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_column(job.result(), "id") == ["first", "second", "third"]


def test_keyed_state_stores_only_changes_between_compactions(spark, tmp_path):
    schema, expected = "value int, key string", {}
    for batch_id, keys in enumerate(["abc", "b", "bd", "a", "", "de"]):
        state = KeyedTable(spark, str(tmp_path), ["key"], schema, compact_after=3)
        state.upsert(
            make_df(spark, [(batch_id, key) for key in keys], schema), batch_id
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert state.last_batch() == batch_id
        assert state.read().orderBy("key").collect() == [
            (value, key) for key, value in expected.items()
        ]
    assert SnapshotStore(spark, str(tmp_path / "snapshots")).versions() == [0, 3]


def test_each_file_is_appended_exactly_once(warehouse, tmp_path):
    def run_stream():
        query = arrivals.append_on_arrival(
            warehouse, str(tmp_path), maxFilesPerTrigger="2"
        )
        query.awaitTermination()
        return collect_sorted_column(warehouse.read(BRONZE), "source_file")

    assert run_stream() == []
    write_landing_file(tmp_path, "a.csv", make_csv_line(), day=100)
    write_landing_file(
        tmp_path, "drifted.csv", make_csv_line(), header="id;precio", day=100
    )
    assert run_stream() == ["a.csv"]

    _remove_last_commit(f"{warehouse.root}/streams/append/checkpoint")
    write_landing_file(tmp_path, "same_content.csv", make_csv_line(), day=200)
    assert run_stream() == ["a.csv", "same_content.csv"]

    write_landing_file(tmp_path, "a.csv", make_csv_line(id="changed"), day=300)
    write_landing_file(tmp_path, "months_old.csv", make_csv_line(), day=1)
    assert run_stream() == ["a.csv", "months_old.csv", "same_content.csv"]
    assert collect_sorted_column(warehouse.read(REJECTED_FILES), "source_file") == [
        "drifted.csv"
    ]


def test_stream_reports_hidden_files_once_and_ingests_other_files(warehouse, tmp_path):
    write_landing_file(tmp_path, ".hidden.csv", make_csv_line())
    for name in ("T10:00.csv", "T11:00.csv"):
        write_landing_file(tmp_path, name, make_csv_line())
        arrivals.append_on_arrival(warehouse, str(tmp_path)).awaitTermination()
    assert collect_sorted_column(warehouse.read(BRONZE), "source_file") == [
        "T10:00.csv",
        "T11:00.csv",
    ]
    assert collect_sorted_column(warehouse.read(REJECTED_FILES), "source_file") == [
        ".hidden.csv"
    ]


def test_files_are_grouped_into_deliveries_by_time_unit(warehouse, tmp_path):
    for name, day in {
        "january.csv": 10,
        "february_1.csv": 35,
        "february_2.csv": 40,
    }.items():
        write_landing_file(tmp_path, name, make_csv_line(), day=day)
    arrivals.refresh_on_arrival(
        warehouse, str(tmp_path), CleaningRules(), SETTINGS, delivery_unit="month"
    ).awaitTermination()
    assert collect_sorted_column(warehouse.read(BRONZE), "source_file") == [
        "february_1.csv",
        "february_2.csv",
    ]


def test_views_reflect_latest_valid_delivery(warehouse, tmp_path, monkeypatch):
    def run_stream():
        query = arrivals.refresh_on_arrival(
            warehouse, str(tmp_path), CleaningRules(), SETTINGS
        )
        query.awaitTermination()
        return collect_sorted_column(warehouse.read_view(MARKET_VIEW), "partido")

    def write_zone_file(zone: str, day: int) -> None:
        listing = make_csv_line(url=f"https://ads.example/{zone}", zona=zone)
        write_landing_file(tmp_path, f"{zone}.csv", listing, day=day)

    write_zone_file("merlo", day=1)
    write_zone_file("tigre", day=30)
    assert run_stream() == ["tigre"]

    version = warehouse.snapshots(FACT).version()
    write_zone_file("lanus", day=2)
    write_landing_file(
        tmp_path, "drifted.csv", make_csv_line(), header="id;precio", day=60
    )
    assert run_stream() == run_stream() == ["tigre"]
    assert warehouse.snapshots(FACT).version() == version

    write_zone_file("pilar", day=30)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(arrivals, "rebuild_tables", lambda *_: 1 / 0)
        run_stream()
    assert run_stream() == ["pilar", "tigre"]
    assert collect_sorted_column(warehouse.read(REJECTED_FILES), "source_file") == [
        "drifted.csv"
    ]

"""Tests for table definitions, atomic writes and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ochava import Warehouse
from ochava.sources.conformance import RequiredColumnError, SchemaDriftError
from ochava.sources.files import OwnedFolder, qualify_path
from ochava.sources.scratch import materialize, scratch_folder
from ochava.sources.snapshots import SnapshotStore
from ochava.sources.tables import Field, Table
from tests.builders import collect_sorted_column, make_df

NOTES_TABLE = Table(
    "silver",
    "notes",
    "A table for tests",
    (
        Field("note_id", "bigint", "Key"),
        Field("title", "string", "It's required", required=True),
        Field("country", "string", "Has a default", default="'Argentina'"),
    ),
    cluster_by=("title",),
    identity="note_id",
)


@pytest.fixture
def notes(spark, warehouse) -> Warehouse:
    warehouse.create([NOTES_TABLE])
    warehouse.overwrite(NOTES_TABLE, make_df(spark, [("first",)], "title string"))
    return warehouse


def test_catalog_stores_comments_and_defaults(spark, notes):
    ddl = spark.sql(f"SHOW CREATE TABLE {notes.name_of(NOTES_TABLE)}").first()[0]
    assert "DEFAULT 'Argentina'" in ddl and "A table for tests" in ddl


def test_defaults_fill_omitted_columns_but_not_nulls(spark, notes):
    assert notes.read(NOTES_TABLE).collect() == [(1, "first", "Argentina")]
    notes.overwrite(
        NOTES_TABLE, make_df(spark, [(None, "second")], "country string, title string")
    )
    assert notes.read(NOTES_TABLE).collect() == [(1, "second", None)]


@pytest.mark.parametrize(
    "row, schema, error",
    [
        (("x", 1), "title string, extra int", SchemaDriftError),
        (("x",), "country string", SchemaDriftError),
        ((1,), "title int", SchemaDriftError),
        ((None,), "title string", RequiredColumnError),
    ],
)
def test_schema_violation_commits_nothing(spark, notes, row, schema, error):
    version = notes.snapshots(NOTES_TABLE).version()
    with pytest.raises(error):
        notes.overwrite(NOTES_TABLE, make_df(spark, [row], schema))
    assert notes.snapshots(NOTES_TABLE).version() == version


def test_failed_overwrite_preserves_existing_rows(spark, notes):
    country = F.when(F.col("id") == 7, F.raise_error("disk on fire")).otherwise("Chile")
    failing_df = spark.range(8).select(
        F.expr("string(id) AS title"), country.alias("country")
    )
    with pytest.raises(Exception, match="disk on fire"):
        notes.overwrite(NOTES_TABLE, failing_df)
    assert collect_sorted_column(notes.read(NOTES_TABLE), "title") == ["first"]


def test_overwrite_can_read_from_target_table(notes):
    notes.overwrite(
        NOTES_TABLE, notes.read(NOTES_TABLE).withColumn("title", F.upper("title"))
    )
    assert collect_sorted_column(notes.read(NOTES_TABLE), "title") == ["FIRST"]


def test_overwrite_raises_for_missing_table(spark, warehouse):
    with pytest.raises(LookupError):
        warehouse.overwrite(NOTES_TABLE, make_df(spark, [("x",)], "title string"))


def test_new_catalog_registers_existing_data(spark, notes):
    reopened = Warehouse(spark, notes.root, f"{notes.prefix}again_")
    reopened.create([NOTES_TABLE])
    assert collect_sorted_column(reopened.read(NOTES_TABLE), "title") == ["first"]
    reopened.recreate([NOTES_TABLE])
    assert reopened.read(NOTES_TABLE).isEmpty()


def test_interrupted_commit_is_recovered_on_restart(spark, notes):
    staged = notes.stage(NOTES_TABLE, make_df(spark, [("second",)], "title string"))
    notes.snapshots(NOTES_TABLE).commit(staged.folder)
    notes.create([NOTES_TABLE])
    assert collect_sorted_column(notes.read(NOTES_TABLE), "title") == ["second"]


def test_append_is_idempotent_per_batch_id(spark, notes):
    for batch_id, title in [(0, "a"), (0, "a"), (1, "b")]:
        notes.append(NOTES_TABLE, make_df(spark, [(title,)], "title string"), batch_id)
    assert collect_sorted_column(notes.read(NOTES_TABLE), "title") == [
        "a",
        "b",
        "first",
    ]


def test_clustered_files_have_disjoint_ranges_and_unique_ids(spark, notes, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    notes.overwrite(
        NOTES_TABLE, spark.range(2000).selectExpr("md5(string(id)) AS title")
    )

    notes_df = notes.read(NOTES_TABLE)
    file_ranges = (
        notes_df.groupBy("_metadata.file_name")
        .agg(F.min("title"), F.max("title"))
        .collect()
    )
    bounds = [bound for _, *min_max in sorted(file_ranges) for bound in min_max]
    ids = collect_sorted_column(notes_df, "note_id")
    assert len(file_ranges) > 1 and bounds == sorted(bounds)
    assert len(set(ids)) == 2000 and ids[0] == 1


def test_snapshot_cleanup_only_removes_versions_from_current_run(spark, tmp_path):
    SnapshotStore(spark, str(tmp_path)).write(spark.range(1))
    second_run_store = SnapshotStore(spark, str(tmp_path))
    for row_count in (2, 3, 4):
        second_run_store.write(spark.range(row_count))

    superseded = [Path(folder).name for folder in second_run_store.superseded()]
    assert superseded == ["version-00000000", "version-00000002"]
    assert second_run_store.read("id bigint").count() == 4


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert qualify_path(spark, materialized_df.inputFiles()[0]).startswith(
        qualify_path(spark, checkpoint_dir)
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")

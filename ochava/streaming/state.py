"""Keyed state that supports batch upserts without shuffling or rewriting unchanged keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ochava.operators.lookup import broadcast_if_small
from ochava.operators.ranking import first_per_group
from ochava.sources import files
from ochava.sources.buckets import read_buckets, write_buckets
from ochava.sources.snapshots import SnapshotStore


def _get_bucket_count(spark: SparkSession, metadata_dir: str) -> int:
    """Return the shuffle partition count pinned at state creation, as in Spark's state store."""
    if not files.child_names(spark, metadata_dir):
        files.make_folder(
            spark, f"{metadata_dir}/{spark.conf.get('spark.sql.shuffle.partitions')}"
        )
    return int(files.child_names(spark, metadata_dir)[0])


class KeyedTable:
    """A table with one row per key, stored as a bucketed snapshot plus per-batch changes.

    Both are versioned by batch ID, which distinguishes replayed batches from new ones.

    Args:
        compact_after: Number of change batches to accumulate before compacting into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        key: Sequence[str],
        schema: str,
        compact_after: int = 10,
    ) -> None:
        self._spark = spark
        self._key = list(key)
        self._schema = schema
        self._compact_after = compact_after
        self._buckets = _get_bucket_count(spark, f"{base_dir}/buckets")
        self._snapshots = SnapshotStore(spark, f"{base_dir}/snapshots")
        self._changes = SnapshotStore(
            spark, f"{base_dir}/changes", keep=2 * compact_after
        )

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return max(self._snapshots.version(), self._changes.version())

    def _recent_changes(self) -> list[str]:
        snapshot_version = self._snapshots.version()
        return [
            self._changes.folder(v)
            for v in self._changes.versions()
            if v > snapshot_version
        ]

    def _snapshot(self) -> DataFrame:
        if (snapshot_dir := self._snapshots.current()) is None:
            return self._snapshots.read(self._schema)
        return read_buckets(
            self._spark, snapshot_dir, self._schema, self._key, self._buckets
        )

    def read(
        self, keys_df: DataFrame | None = None, or_where: Column | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally filtered to the materialized ``keys_df``.

        Args:
            or_where: Also return the latest rows matching this predicate, regardless of key.
        """
        snapshot_df = self._snapshot()
        change_dirs = self._recent_changes()
        if not change_dirs:
            return self._narrowed(snapshot_df, keys_df, or_where)
        changes_df = self._spark.read.schema(self._schema).parquet(*change_dirs)
        unchanged_df = snapshot_df.join(
            broadcast_if_small(changes_df), self._key, "left_anti"
        )
        # Directory names sort in batch ID order, so the file path serves as a version.
        versioned_df = changes_df.withColumn("_file", F.col("_metadata.file_path"))
        if or_where is None:
            latest_df = first_per_group(
                self._narrowed(versioned_df, keys_df), self._key, [F.desc("_file")]
            )
        else:
            latest_df = first_per_group(versioned_df, self._key, [F.desc("_file")])
            latest_df = self._narrowed(latest_df, keys_df, or_where)
        return latest_df.drop("_file").unionByName(
            self._narrowed(unchanged_df, keys_df, or_where)
        )

    def _narrowed(
        self, df: DataFrame, keys_df: DataFrame | None, or_where: Column | None = None
    ) -> DataFrame:
        if keys_df is None:
            return df
        lookup_df = keys_df.select(*self._key, F.lit(True).alias("_wanted")).distinct()
        joined_df = df.join(broadcast_if_small(lookup_df), self._key, "left")
        predicate = (
            F.col("_wanted") if or_where is None else F.col("_wanted") | or_where
        )
        return joined_df.where(predicate).select(*df.columns)

    def _write_snapshot(self, df: DataFrame, batch_id: int) -> None:
        staged = self._snapshots.pending()
        write_buckets(df, staged.path, self._key, self._buckets)
        self._snapshots.commit(staged, batch_id)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace the row for each key in ``updates_df``."""
        if self.last_batch() < 0:
            self._write_snapshot(updates_df, batch_id)
            return
        self._changes.write(updates_df, batch_id)
        if len(self._recent_changes()) >= self._compact_after:
            self._write_snapshot(self.read(), batch_id)

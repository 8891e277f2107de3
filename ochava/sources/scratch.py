"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ochava.sources.files import OwnedFolder


@cache
def _local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="ochava-")).as_uri()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root()


def _new_folder(spark: SparkSession, label: str) -> OwnedFolder:
    folder = OwnedFolder(
        spark, f"{_shared_root(spark)}/ochava-{label}-{uuid.uuid4().hex}"
    )
    folder.remove_on_exit()
    return folder


def _store(rows: DataFrame, folder: OwnedFolder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the path of a new, empty shared folder that is deleted on application exit."""
    return _new_folder(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back to truncate the lineage."""
    return _store(rows, _new_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up when the block exits. Use in long-running jobs."""
    folder = _new_folder(rows.sparkSession, "rows")
    try:
        yield _store(rows, folder)
    finally:
        folder.remove()

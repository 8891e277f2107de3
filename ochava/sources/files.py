"""Hadoop FileSystem API helpers that work on any file system supported by Spark."""

from collections.abc import Iterable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve_fs_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in ``directory``, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def modification_times(
    spark: SparkSession, directory: str, pattern: str
) -> dict[str, int]:
    """Map each file name matching the glob to its modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_fs_and_path(spark, directory)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    statuses = (
        status for status in fs.listStatus(hadoop_path, glob_filter) if status.isFile()
    )
    return {
        status.getPath().getName(): status.getModificationTime() for status in statuses
    }


def total_bytes(spark: SparkSession, paths: Iterable[str], threshold: int) -> int:
    """Sum the file sizes in bytes, stopping early once the total exceeds ``threshold``."""
    total = 0
    for path in paths:
        fs, hadoop_path = _resolve_fs_and_path(spark, path)
        total += fs.getFileStatus(hadoop_path).getLen()
        if total > threshold:
            break
    return total


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_fs_and_path(spark, directory)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {directory}")


class OwnedFolder:
    """A directory created by this process. Only such directories may be moved or deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)
        self._spark = spark
        self.path = path

    def move_to(self, path: str) -> None:
        """Rename the directory to ``path``, which must not already exist."""
        fs, source = _resolve_fs_and_path(self._spark, self.path)
        _, target = _resolve_fs_and_path(self._spark, path)
        if fs.exists(target):
            raise FileExistsError(path)
        if not fs.rename(source, target):
            raise OSError(f"could not rename {self.path} to {path}")
        self.path = path

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _resolve_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        fs, hadoop_path = _resolve_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)

"""Atomic writes to plain Parquet folders.

Overwriting a Parquet folder in place deletes the old data before the new data is written. This
module writes to a staging folder and renames it on completion, so readers never see partial output
and a job can be stopped at any time. Like streaming checkpoints, this requires an atomic rename and
a single writer.
"""

import re
import uuid
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ochava.sources import files

_VERSION_NAME_PATTERN = re.compile(r"version-(\d+)")


def _create_staging_folder(spark: SparkSession, path_prefix: str) -> files.OwnedFolder:
    folder = files.OwnedFolder(spark, f"{path_prefix}-{uuid.uuid4().hex}")
    # Committing renames the folder, so only uncommitted data is deleted on exit.
    folder.remove_on_exit()
    return folder


def _stage(df: DataFrame, path_prefix: str) -> files.OwnedFolder:
    folder = _create_staging_folder(df.sparkSession, path_prefix)
    df.write.mode("append").parquet(folder.path)
    return folder


def append_batch(df: DataFrame, folder: str, batch_id: int | str) -> None:
    """Append a batch to the log in ``folder``. Idempotent: an existing batch ID is skipped."""
    batch_path = f"{folder}/batch-{batch_id}"
    if not files.exists(df.sparkSession, batch_path):
        # Spark readers ignore names that start with an underscore.
        _stage(df, f"{folder}/_pending").move_to(batch_path)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all committed batches from the log in ``folder``."""
    if not files.exists(spark, folder):
        return _empty_df(spark, schema)
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)


def _empty_df(spark: SparkSession, schema: str) -> DataFrame:
    # limit(0) tells the optimizer that the DataFrame is empty, so it is pruned from query plans.
    return spark.createDataFrame([], schema).limit(0)


class SnapshotStore:
    """Stores a table's snapshots in numbered version folders. The highest version is current.

    A long-running writer retains only the last ``keep`` versions that it wrote; the previous
    version may still have active readers. Versions from earlier runs are left to a retention
    policy, and :meth:`superseded` lists them.

    Tables that must be committed together are stored as *members*: subfolders of shared version
    folders. A member's current snapshot is in the highest version that contains it.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2) -> None:
        self._spark = spark
        self._root = root
        self._keep = keep
        self._written: dict[str, deque[files.OwnedFolder]] = defaultdict(deque)

    def folder(self, version: int) -> str:
        """Return the folder path for a version."""
        return f"{self._root}/version-{version:08d}"

    def versions(self) -> list[int]:
        """List the stored version numbers, oldest first."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, files.child_names(self._spark, self._root)
        )
        return sorted(int(match[1]) for match in matches if match)

    def version(self) -> int:
        """Return the current version number, or -1 if no version exists."""
        return max(self.versions(), default=-1)

    def _newest_first(self, member: str) -> Iterator[str]:
        for version in reversed(self.versions()):
            if not member:
                yield self.folder(version)
            elif files.exists(
                self._spark, folder := f"{self.folder(version)}/{member}"
            ):
                yield folder

    def current(self, member: str = "") -> str | None:
        """Return the path of the current snapshot, or ``None`` if there is none."""
        return next(self._newest_first(member), None)

    def superseded(self, member: str = "") -> list[str]:
        """List the paths of superseded snapshots, oldest first."""
        return list(self._newest_first(member))[:0:-1]

    def stream(self, schema: str, member: str = "") -> DataFrame:
        """Stream the current snapshot, then every file added to this or a later version."""
        escaped_root = re.sub(r"[][{}*?\\]", r"\\\g<0>", self._root)
        reader = self._spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        version = F.regexp_extract(
            "_metadata.file_path", f".*/{_VERSION_NAME_PATTERN.pattern}/", 1
        )
        stream_df = reader.parquet(f"{escaped_root}/version-*/{member}")
        return stream_df.where(version.cast("int") >= self.version())

    def read(self, schema: str) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if no version exists."""
        folder = self.current()
        if folder is None:
            return _empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(folder)

    def pending(self) -> files.OwnedFolder:
        """Create an empty staging folder for a new version."""
        return _create_staging_folder(self._spark, f"{self._root}/pending")

    def stage(self, df: DataFrame) -> files.OwnedFolder:
        """Write ``df``, which may derive from the current version, without committing it."""
        return _stage(df, f"{self._root}/pending")

    def commit(
        self, staging_folder: files.OwnedFolder, version: int | None = None
    ) -> None:
        """Commit a staging folder as the current version, using the next number by default."""
        staging_folder.move_to(
            self.folder(self.version() + 1 if version is None else version)
        )
        self._retain("", staging_folder)

    def commit_members(self, staged_members: Mapping[str, files.OwnedFolder]) -> None:
        """Move staged members into one folder and commit them with a single atomic rename."""
        version_folder = self.pending()
        for member, folder in staged_members.items():
            folder.move_to(f"{version_folder.path}/{member}")
        version_folder.move_to(self.folder(self.version() + 1))
        for member, folder in staged_members.items():
            folder.path = f"{version_folder.path}/{member}"
            self._retain(member, folder)

    def _retain(self, member: str, folder: files.OwnedFolder) -> None:
        retained_folders = self._written[member]
        retained_folders.append(folder)
        if len(retained_folders) > self._keep:
            retained_folders.popleft().remove()

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Stage and commit ``df``."""
        self.commit(self.stage(df), version)

    def start_empty(self, member: str = "") -> str:
        """Create an empty snapshot as the current version and return its path."""
        folder = f"{self.folder(self.version() + 1)}/{member}".rstrip("/")
        files.make_folder(self._spark, folder)
        return folder

"""A warehouse with one catalog database per layer, backed by Parquet folders under one root."""

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ochava.functions.literals import quote_sql_string
from ochava.operators.upsert import UpsertResult
from ochava.sources import conformance, files
from ochava.sources.scratch import scratch_folder
from ochava.sources.snapshots import SnapshotStore, append_batch
from ochava.sources.tables import Table

VIEW_LAYER = "semantic"

_log = logging.getLogger(__name__)


class StagedLoad(NamedTuple):
    """A table snapshot that has been written but not yet committed."""

    table: Table
    folder: files.OwnedFolder


def _family_member_name(table: Table) -> str:
    return table.name if table.family else ""


class Warehouse:
    """Creates, reads and writes the warehouse tables.

    An overwrite writes a full snapshot and then updates the table location in the catalog. Readers
    never see partial data, a failed load changes nothing, and a load may read its own target table.

    Args:
        root: Root folder for the data of all layers.
        prefix: Database name prefix that lets several warehouses share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"prefix may hold only letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._snapshots: dict[str, SnapshotStore] = {}

    @classmethod
    def temporary(
        cls, spark: SparkSession, tables: Iterable[Table] = ()
    ) -> "Warehouse":
        """Create a temporary warehouse with empty ``tables`` and a unique database prefix."""
        warehouse = cls(
            spark, scratch_folder(spark, "warehouse"), f"w{uuid.uuid4().hex[:10]}_"
        )
        warehouse.create(tables)
        return warehouse

    def database(self, layer: str) -> str:
        """Return the catalog database name for a layer."""
        return f"{self.prefix}{layer}"

    def name_of(self, table: Table) -> str:
        """Return the qualified name of a table."""
        return f"{self.database(table.layer)}.{table.name}"

    def view_name(self, view: str) -> str:
        """Return the qualified name of a published view."""
        return f"{self.database(VIEW_LAYER)}.{view}"

    def snapshots(self, table: Table) -> SnapshotStore:
        """Return the snapshot store for a table or its family."""
        folder = f"{self.root}/{table.layer}/{table.family or table.name}"
        return self._snapshots.setdefault(folder, SnapshotStore(self.spark, folder))

    def superseded(self, table: Table) -> list[str]:
        """List a table's superseded snapshot paths, oldest first, for use by a retention policy."""
        return self.snapshots(table).superseded(_family_member_name(table))

    def _create_database(self, layer: str) -> None:
        location = quote_sql_string(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION {location}"
        )

    def _exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table))

    def _point_at(self, table: Table, folder: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name_of(table)} SET LOCATION {quote_sql_string(folder)}"
        )
        _log.info("%s now reads from %s", self.name_of(table), folder)

    def create(self, tables: Iterable[Table]) -> None:
        """Create missing catalog tables and set each table's location to its latest snapshot."""
        tables = list(tables)
        for layer in {table.layer for table in tables}:
            self._create_database(layer)
        for table in tables:
            store = self.snapshots(table)
            folder = store.current(_family_member_name(table)) or store.start_empty(
                _family_member_name(table)
            )
            if self._exists(table):
                self._point_at(table, folder)
                continue
            self.spark.sql(
                f"CREATE TABLE {self.name_of(table)}"
                f" ({', '.join(field.definition for field in table.fields)})"
                " USING parquet OPTIONS (recursiveFileLookup true)"
                f" LOCATION {quote_sql_string(folder)} COMMENT {quote_sql_string(table.comment)}"
            )

    def recreate(self, tables: Iterable[Table]) -> None:
        """Drop the tables and recreate them empty."""
        tables = list(tables)
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(table)}")
            self.snapshots(table).start_empty(_family_member_name(table))
        self.create(tables)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot."""
        return self.spark.table(self.name_of(table))

    def read_data(self, table: Table) -> DataFrame:
        """Read the table's current snapshot without the audit columns."""
        return self.read(table).select(*table.data_columns)

    def stream(self, table: Table) -> DataFrame:
        """Stream the table's current rows, then the rows of every later append or overwrite."""
        return self.snapshots(table).stream(table.schema, _family_member_name(table))

    def _checked(self, table: Table, df: DataFrame) -> DataFrame:
        if not self._exists(table):
            raise LookupError(
                f"{self.name_of(table)} does not exist; create it before loading it"
            )
        df = conformance.conform_schema(conformance.apply_defaults(df, table), table)
        conformance.enforce_not_null(df, table)
        return conformance.cluster_rows(df, table)

    def stage(self, table: Table, df: DataFrame) -> StagedLoad:
        """Validate ``df`` against the table definition and write it without committing."""
        df = conformance.fill_identity(self._checked(table, df), table)
        return StagedLoad(table, self.snapshots(table).stage(df))

    def stage_all(self, loads: Mapping[Table, DataFrame]) -> list[StagedLoad]:
        """Stage independent loads concurrently, waiting for all before returning or raising."""
        inheritable = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(loads)) as pool:
            futures = [
                pool.submit(inheritable(self.stage), *load) for load in loads.items()
            ]
        return [future.result() for future in futures]

    def read_staged(self, load: StagedLoad) -> DataFrame:
        """Read a staged load before it is committed."""
        return self.spark.read.schema(load.table.schema).parquet(load.folder.path)

    def commit(self, *loads: StagedLoad) -> None:
        """Replace each table's contents with its staged load. This is a metadata-only operation.

        Loads in the same family are committed atomically. If the job stops before the catalog is
        updated, :meth:`create` repairs the table locations.
        """
        members_by_store: dict[SnapshotStore, dict[str, files.OwnedFolder]] = (
            defaultdict(dict)
        )
        for table, folder in loads:
            if table.family:
                members_by_store[self.snapshots(table)][table.name] = folder
            else:
                self.snapshots(table).commit(folder)
        for store, members in members_by_store.items():
            store.commit_members(members)
        for table, folder in loads:
            self._point_at(table, folder.path)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table by staging and committing ``df``."""
        self.commit(self.stage(table, df))

    def merge(
        self, table: Table, upsert: UpsertResult, identity_after: int = 0
    ) -> None:
        """Write the result of an upsert. Only the changed rows are validated and sorted.

        An insert-only upsert appends new files. Updating existing rows requires a new snapshot.
        """
        df = self._checked(table, upsert.changed)
        store = self.snapshots(table)
        if upsert.replaces_rows:
            df = upsert.unchanged.unionByName(df)
        df = conformance.fill_identity(df, table, identity_after)
        if upsert.replaces_rows:
            self.commit(StagedLoad(table, store.stage(df)))
        else:
            append_batch(
                df,
                store.current(_family_member_name(table)),
                f"merge-{uuid.uuid4().hex}",
            )
            self.spark.catalog.refreshTable(self.name_of(table))

    def append(self, table: Table, df: DataFrame, batch_id: int | str) -> None:
        """Validate ``df`` and append it to the table, unless ``batch_id`` was already written."""
        folder = self.snapshots(table).current(_family_member_name(table))
        append_batch(self._checked(table, df), folder, batch_id)
        self.spark.catalog.refreshTable(self.name_of(table))

    def publish_view(self, view: str, comment: str, query: str) -> None:
        """Create or replace a view in the catalog."""
        self._create_database(VIEW_LAYER)
        name = self.view_name(view)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {quote_sql_string(comment)} AS {query}"
        )

    def read_view(self, view: str) -> DataFrame:
        """Read a published view."""
        return self.spark.table(self.view_name(view))

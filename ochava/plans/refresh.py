"""Setting the warehouse up, refreshing it from end to end, and taking stock of it."""

from pyspark.sql import DataFrame

from ochava.operators.profiling import row_counts
from ochava.plans.bronze import load_bronze
from ochava.plans.gold import load_star
from ochava.plans.incremental import merge_into_silver, merge_into_star
from ochava.plans.silver import build_silver, load_silver
from ochava.plans.views import publish_views
from ochava.rules import CleaningRules
from ochava.settings import LoadSettings
from ochava.sources.scratch import materialize
from ochava.sources.tables import (
    BRONZE,
    CORE_TABLES,
    REJECTED_FILES,
    SILVER,
    STAR_TABLES,
)
from ochava.sources.warehouse import Warehouse

REFRESHED_TABLES = (*CORE_TABLES, REJECTED_FILES)
LAYERS = ("bronze", "silver", "gold")


def initialize_warehouse(warehouse: Warehouse) -> None:
    """Create the seven core tables, preserving bronze data and emptying the downstream tables."""
    warehouse.create([BRONZE])
    warehouse.recreate([SILVER, *STAR_TABLES])


def register_in_catalog(warehouse: Warehouse) -> None:
    """Register the tables and views in the session catalog without loading data."""
    warehouse.create(REFRESHED_TABLES)
    publish_views(warehouse)


def rebuild_tables(
    warehouse: Warehouse, rules: CleaningRules, settings: LoadSettings
) -> None:
    """Rebuild silver from the bronze table, then the star schema from silver.

    Silver is fully rebuilt because a single new row can shift the outlier bounds and change which
    existing rows are filtered out.
    """
    load_silver(warehouse, warehouse.read(BRONZE), rules, settings)
    load_star(warehouse, warehouse.read(SILVER))


def refresh_warehouse(
    warehouse: Warehouse,
    landing_folder: str,
    rules: CleaningRules,
    settings: LoadSettings,
) -> None:
    """Run a full refresh of bronze, silver and gold from the landing folder and publish the views.

    A failed stage aborts the job. Each stage fully overwrites its tables, so a failed or
    interrupted job is safe to rerun.
    """
    warehouse.create(REFRESHED_TABLES)
    load_bronze(warehouse, landing_folder, settings.windows_files)
    rebuild_tables(warehouse, rules, settings)
    publish_views(warehouse)


def merge_delivery(
    warehouse: Warehouse,
    landing_folder: str,
    rules: CleaningRules,
    settings: LoadSettings,
) -> None:
    """Load the landing folder like :func:`refresh_warehouse`, but upsert into silver and gold."""
    warehouse.create(REFRESHED_TABLES)
    load_bronze(warehouse, landing_folder, settings.windows_files)
    cleaned = materialize(build_silver(warehouse.read(BRONZE), rules, settings))
    merge_into_silver(warehouse, cleaned)
    merge_into_star(warehouse, cleaned)
    publish_views(warehouse)


def layer_inventory(warehouse: Warehouse) -> DataFrame:
    """List the catalog tables in all three layers with their table type and row count."""
    catalog = warehouse.spark.catalog
    databases = {layer.upper(): warehouse.database(layer) for layer in LAYERS}
    tables = {
        (layer, table.name, table.tableType): warehouse.spark.table(
            f"{database}.{table.name}"
        )
        for layer, database in databases.items()
        for table in catalog.listTables(database)
        if not table.isTemporary and table.tableType != "VIEW"
    }
    inventory = row_counts(tables, ["capa", "table_name", "table_type"], "registros")
    return inventory.orderBy("capa", "table_name")

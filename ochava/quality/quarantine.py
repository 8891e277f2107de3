"""Quarantine bronze rows rejected by the silver load, with their rejection reasons."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.operators.barriers import keep_where
from ochava.operators.lookup import as_lookup
from ochava.plans import silver
from ochava.rules import CleaningRules
from ochava.settings import LoadSettings
from ochava.sources.scratch import materialize
from ochava.sources.tables import QUARANTINE
from ochava.sources.warehouse import Warehouse


def _first_failure(checks: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )


def rejected_rows(
    bronze: DataFrame, rules: CleaningRules, settings: LoadSettings
) -> DataFrame:
    """Return the original bronze rows excluded from silver, each with its first failed check.

    Invalid rows go directly from the scan to the output. Only valid rows go through the silver
    load's deduplication, so silver and quarantine counts always reconcile with bronze. Identical
    rows are distinguished by file path and row index, so ``bronze`` must be read from Parquet.
    """
    row_id = F.struct(
        F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
    )
    indexed = bronze.withColumn("_origin", row_id)
    bounds = materialize(
        silver.outlier_bounds(silver.prepare_listings(bronze, settings), settings)
    )

    reason = _first_failure(silver.validity_checks() | silver.outlier_checks()).alias(
        "reason"
    )
    typed_with_bounds = silver.with_bounds(
        silver.cast_listings(bronze, settings), bounds
    )
    invalid = keep_where(
        typed_with_bounds.select(*bronze.columns, reason), F.isnotnull("reason")
    )

    valid = silver.trimmed_listings(indexed, settings, bounds)
    retained_ids = as_lookup(silver.deduplicate(valid, rules).select("_origin"))
    duplicates = valid.join(retained_ids, "_origin", "left_anti")
    return invalid.union(duplicates.select(*bronze.columns, F.lit("duplicate")))


def load_quarantine(
    warehouse: Warehouse,
    bronze: DataFrame,
    rules: CleaningRules,
    settings: LoadSettings,
) -> None:
    """Overwrite the quarantine table with the ``bronze`` rows rejected by the silver load."""
    warehouse.overwrite(QUARANTINE, rejected_rows(bronze, rules, settings))

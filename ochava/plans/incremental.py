"""Incremental loads that upsert a cleaned crawl into silver and the star schema.

Both merges update an existing row only when the incoming publication date is newer, so they are
idempotent and safe to retry.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.operators.upsert import upsert_newer
from ochava.plans.gold import (
    DIMENSIONS,
    build_fact,
    build_new_members,
    extract_distinct_members,
)
from ochava.plans.silver import LISTING_KEY
from ochava.sources.conformance import apply_defaults
from ochava.sources.scratch import materialized
from ochava.sources.tables import FACT, SILVER
from ochava.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SilverMergeResult:
    """Merge metadata: the timestamp set on changed rows and the maximum id before the merge."""

    merged_at: datetime
    last_known_id: int

    def action(self) -> Column:
        """Return the merge action for each row: ``inserted``, ``updated`` or ``kept``."""
        return (
            F.when(F.col(SILVER.identity) > self.last_known_id, "inserted")
            .when(F.col("_processing_timestamp") == self.merged_at, "updated")
            .otherwise("kept")
        )


def merge_into_silver(warehouse: Warehouse, cleaned: DataFrame) -> SilverMergeResult:
    """Upsert cleaned listings. Existing rows keep their ids and new rows get higher ones."""
    existing = warehouse.read(SILVER)
    result = SilverMergeResult(
        datetime.now(UTC), existing.agg(F.max(SILVER.identity)).first()[0] or 0
    )
    timestamped = cleaned.withColumn("_processing_timestamp", F.lit(result.merged_at))
    incoming = apply_defaults(timestamped, SILVER).drop(SILVER.identity)
    merged = upsert_newer(existing, incoming, LISTING_KEY, "fecha_publicacion")
    warehouse.merge(SILVER, merged, identity_after=result.last_known_id)
    return result


def merge_into_star(warehouse: Warehouse, cleaned: DataFrame) -> None:
    """Add new dimension members, preserving existing keys, then upsert facts on ``row_hash``.

    Committing the dimensions first maintains referential integrity throughout the load.
    ``cleaned`` is read twice, so it should be stored or materialized.
    """
    updated_dimensions = {}
    with materialized(extract_distinct_members(cleaned)) as distinct_members:
        for dimension in DIMENSIONS:
            existing = warehouse.read(dimension.table)
            new_members = apply_defaults(
                build_new_members(dimension, distinct_members, existing),
                dimension.table,
            )
            updated_dimensions[dimension.table] = existing.unionByName(new_members)
        warehouse.commit(*warehouse.stage_all(updated_dimensions))

    dimension_dfs = {table: warehouse.read(table) for table in updated_dimensions}
    incoming = apply_defaults(build_fact(cleaned, dimension_dfs), FACT)
    merged = upsert_newer(warehouse.read(FACT), incoming, ["row_hash"], "fecha_id")
    warehouse.merge(FACT, merged)

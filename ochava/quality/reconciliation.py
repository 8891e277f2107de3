"""Cross-layer reconciliation checks and refresh diffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.functions.parsing import AMOUNT_TYPE
from ochava.market.listings import current_listings
from ochava.operators.lookup import broadcast_if_small
from ochava.operators.profiling import row_counts
from ochava.plans import gold
from ochava.plans.silver import LISTING_KEY, trimmed_listings
from ochava.plans.views import denormalize_star
from ochava.settings import LoadSettings
from ochava.sources.tables import BRONZE, FACT, SILVER
from ochava.sources.warehouse import Warehouse


def layer_row_counts(bronze: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return row counts for bronze and the silver layer derived from it."""
    silver_keys = trimmed_listings(bronze, settings).select(*LISTING_KEY).distinct()
    layers = {
        (f"Bronze ({BRONZE.name})",): bronze,
        (f"Silver ({SILVER.name})",): silver_keys,
    }
    return row_counts(layers, ["tabla"], "registros")


def star_integrity(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Check the stored star schema's row counts, hash uniqueness and referential integrity.

    Parquet cannot enforce these constraints.
    """
    fact = warehouse.read(FACT)
    joined, unresolved_counts = fact, []
    for dimension in gold.DIMENSIONS:
        check_name = f"unresolved_{dimension.key.removesuffix('_id')}"
        keys = warehouse.read(dimension.table).select(
            dimension.key, F.lit(True).alias(check_name)
        )
        joined = joined.join(broadcast_if_small(keys.distinct()), dimension.key, "left")
        unresolved_counts.append(F.count_if(F.isnull(check_name)).alias(check_name))
    key_checks = joined.agg(*unresolved_counts).unpivot(
        [], None, "check_name", "row_count"
    )

    duplicate_check = fact.agg(
        F.lit("repeated_row_hash").alias("check_name"),
        (F.count("*") - F.count_distinct("row_hash")).alias("row_count"),
    )
    datasets = {
        ("silver_rows",): silver,
        ("fact_rows",): fact,
        ("view_rows",): denormalize_star(warehouse),
    }
    counts = row_counts(datasets, ["check_name"], "row_count")
    return counts.unionByName(duplicate_check).unionByName(key_checks)


def refresh_diff(
    silver: DataFrame, bronze: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Compare each listing's current price in ``silver`` with its price after loading ``bronze``.

    Deduplication is skipped: it keeps the latest row for each URL and price, so it cannot change a
    listing's current price.
    """
    old, new = F.col("old_price"), F.col("new_price")
    old_prices = current_listings(silver).select(
        "url", F.col("precio_usd").alias("old_price")
    )
    new_prices = current_listings(trimmed_listings(bronze, settings)).select(
        "url", F.col("precio_usd").alias("new_price")
    )
    status = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "repriced")
        .otherwise("same")
    )
    return old_prices.join(new_prices, "url", "full").select(
        "url",
        status.alias("status"),
        old,
        new,
        (new - old).try_cast(AMOUNT_TYPE).alias("price_change"),
    )

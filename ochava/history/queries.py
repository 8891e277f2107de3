"""Named listing history queries over a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from ochava.history import timelines
from ochava.plans.silver import classify_zones, dated_listings
from ochava.settings import QUERY_SETTINGS
from ochava.sources.extracts import read_bronze, read_zone_rules
from ochava.sources.tables import PRICE_HISTORY
from ochava.sources.warehouse import Warehouse


def _load_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dated_listings(read_bronze(spark, sf_dir), QUERY_SETTINGS)


def listing_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back each listing's price versions with their validity periods."""
    warehouse = Warehouse.temporary(spark, [PRICE_HISTORY])
    warehouse.overwrite(
        PRICE_HISTORY, timelines.price_history(_load_observations(spark, sf_dir))
    )
    return warehouse.read(PRICE_HISTORY)


def listing_market_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's periods on the market, split at gaps of more than 30 days."""
    return timelines.compute_market_spells(_load_observations(spark, sf_dir))


def time_on_market_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the listing survival curve by days listed, per region and operation type."""
    observations_df = classify_zones(
        _load_observations(spark, sf_dir), read_zone_rules(spark, sf_dir)
    )
    return timelines.estimate_time_on_market(
        observations_df, ["region", "tipo_operacion"]
    )


def active_supply_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct active listings per day, region and operation type."""
    observations_df = classify_zones(
        _load_observations(spark, sf_dir), read_zone_rules(spark, sf_dir)
    )
    return timelines.compute_active_supply(
        observations_df, ["region", "tipo_operacion"]
    )

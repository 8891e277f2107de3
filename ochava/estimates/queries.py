"""Named approximate queries over an extracts directory."""

from pyspark.sql import DataFrame, SparkSession

from ochava.estimates import market
from ochava.operators import sketches
from ochava.plans import silver
from ochava.settings import QUERY_SETTINGS
from ochava.sources.extracts import read_bronze, read_silver, read_zone_rules
from ochava.sources.tables import AD_SKETCHES
from ochava.sources.warehouse import Warehouse


def approx_outlier_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the silver load's price and area outlier bounds in bounded memory."""
    listings = silver.prepare_listings(read_bronze(spark, sf_dir), QUERY_SETTINGS)
    bounds = silver.outlier_bounds(
        listings, QUERY_SETTINGS, sketches.approximate_quantiles
    )
    return silver.bounds_report(bounds)


def approx_market_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate price quartiles by district, by region and overall."""
    return market.estimate_price_quartiles(read_silver(spark, sf_dir))


def approx_distinct_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct ads per region and month, with totals, from stored HLL sketches."""
    warehouse = Warehouse.temporary(spark, [AD_SKETCHES])
    sketches_df = market.build_ad_sketches(
        read_bronze(spark, sf_dir), read_zone_rules(spark, sf_dir)
    )
    warehouse.overwrite(AD_SKETCHES, sketches_df)
    return market.estimate_distinct_ads(warehouse.read(AD_SKETCHES))


def approx_column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each bronze column's cardinality to distinguish keys from categorical columns."""
    return sketches.column_cardinality(read_bronze(spark, sf_dir))


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the URLs, zones and streets that each appear in at least 0.5% of bronze rows."""
    return sketches.heavy_hitters(
        read_bronze(spark, sf_dir), ["url", "zona", "calle"], 0.005
    )

"""Named matching queries that run against a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from ochava.matching import fingerprints, streets
from ochava.matching.near_duplicates import near_duplicates
from ochava.plans.silver import classify_zones, prepare_listings, cast_listings
from ochava.settings import QUERY_SETTINGS
from ochava.sources.extracts import read_bronze, read_zone_rules


def _listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare_listings(read_bronze(spark, sf_dir), QUERY_SETTINGS)


def cross_listing_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find properties listed under multiple URLs with the same operation, address and area."""
    return fingerprints.cross_listings(_listings(spark, sf_dir))


def near_duplicate_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find listing pairs for the same property, tolerating street typos or area differences."""
    return near_duplicates(_listings(spark, sf_dir))


def property_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each listing to a cluster linked by reposts and reused URLs."""
    return fingerprints.ad_clusters(_listings(spark, sf_dir))


def repost_share_by_district(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of each district's listings that are reposts of the same properties."""
    listings = classify_zones(_listings(spark, sf_dir), read_zone_rules(spark, sf_dir))
    return fingerprints.supply_inflation(listings, ["partido", "tipo_operacion"])


def standardize_street_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each street spelling in bronze to its standard name."""
    return streets.build_street_lookup(
        cast_listings(read_bronze(spark, sf_dir), QUERY_SETTINGS)
    )


def cross_listings_by_standard_street(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find properties listed under multiple URLs after standardizing street names."""
    street_lookup = standardize_street_names(spark, sf_dir)
    standardized = streets.with_standard_streets(
        _listings(spark, sf_dir), street_lookup
    )
    return fingerprints.cross_listings(standardized)

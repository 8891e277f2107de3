"""Named queries that run each streaming job over the full bronze extract in a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from ochava.settings import QUERY_SETTINGS
from ochava.sources.extracts import read_silver, read_zone_rules, stream_bronze
from ochava.sources.scratch import scratch_folder
from ochava.streaming.ads import LatestListings, ListingLifecycle, PriceChanges
from ochava.streaming.job import BronzeStreamJob
from ochava.streaming.market import OutlierAlerts, WeeklyMarket


def _run_until_caught_up(
    spark: SparkSession, sf_dir: str, job_cls: type[BronzeStreamJob], *job_args
) -> DataFrame:
    base_dir = scratch_folder(spark, "stream")
    return job_cls(spark, base_dir, QUERY_SETTINGS, *job_args).catch_up(
        stream_bronze(spark, sf_dir)
    )


def stream_latest_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest row and the occurrence count for each URL and USD price."""
    return _run_until_caught_up(spark, sf_dir, LatestListings)


def stream_price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log of listings whose price changed since the last delivery containing them."""
    return _run_until_caught_up(spark, sf_dir, PriceChanges)


def stream_listing_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return events for listings that first appear, are inactive for four weeks, or reappear."""
    return _run_until_caught_up(spark, sf_dir, ListingLifecycle)


def stream_weekly_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly listing counts and prices by region and operation type, including late data."""
    return _run_until_caught_up(
        spark, sf_dir, WeeklyMarket, read_zone_rules(spark, sf_dir)
    )


def stream_outlier_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for incoming prices outside their district's bounds in the silver extract."""
    zone_rules = read_zone_rules(spark, sf_dir)
    silver_df = read_silver(spark, sf_dir)
    return _run_until_caught_up(spark, sf_dir, OutlierAlerts, zone_rules, silver_df)

"""Named market analytics queries over a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from ochava.market import comparables, geography, indices, peers, rentals, trends
from ochava.sources.extracts import read_silver


def market_geo_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return supply and median prices by district, region, city and whole market."""
    return geography.geo_rollup(read_silver(spark, sf_dir))


def market_price_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listing counts and cumulative shares per price band, by region and operation."""
    return geography.price_histogram(read_silver(spark, sf_dir))


def market_district_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank districts by quarterly price per square metre, with the prior quarter's rank."""
    return geography.district_ranking(read_silver(spark, sf_dir))


def market_monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly median unit prices by region, with month-over-month and year-over-year ratios."""
    return trends.monthly_trend(read_silver(spark, sf_dir))


def market_rolling_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each district's price per square metre over a trailing 30-day window."""
    return trends.rolling_price(read_silver(spark, sf_dir))


def market_yield_by_rooms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gross rental yield and payback period by year, district and room count."""
    return rentals.yield_by_rooms(read_silver(spark, sf_dir))


def market_fee_burden(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly fees and their share of total rental cost by district."""
    return rentals.fee_burden(read_silver(spark, sf_dir))


def market_feature_premium(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the price premium for condition and parking among otherwise similar listings."""
    return peers.feature_premium(read_silver(spark, sf_dir))


def underpriced_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten sale listings per district priced furthest below their peer median."""
    return peers.underpriced(read_silver(spark, sf_dir))


def comparable_valuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each listing's value from its ten most recent comparables."""
    return comparables.comparable_valuation(read_silver(spark, sf_dir))


def mix_adjusted_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a monthly price index adjusted for the mix of districts and room counts."""
    return indices.mix_adjusted_index(read_silver(spark, sf_dir))


def repeat_listing_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a monthly asking-price index based on the price changes of republished ads."""
    return indices.repeat_listing_index(read_silver(spark, sf_dir))

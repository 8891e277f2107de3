"""Named ML queries over a directory of extracts. Each trains and scores in a single run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ochava.learning import condition, districts, forecast, prices, segments
from ochava.sources.extracts import read_bronze, read_silver, read_zone_rules

FORECAST_START = date(2025, 10, 1)


def learned_sale_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each sale listing's price from its location, size and attributes."""
    return prices.sale_prices(read_silver(spark, sf_dir))


def learned_rent_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each listing's rent and compute the gross yield of sale listings."""
    return prices.rent_yields(read_silver(spark, sf_dir))


def learned_condition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each listing's condition."""
    return condition.predict_conditions(read_silver(spark, sf_dir))


def learned_district(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the district of each address from its text."""
    return districts.predict_districts(
        read_bronze(spark, sf_dir), read_zone_rules(spark, sf_dir)
    )


def suggested_zone_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a district for each zone string that matches no rule, to help write new rules."""
    bronze = read_bronze(spark, sf_dir)
    zone_rules = read_zone_rules(spark, sf_dir)
    return districts.suggest_zone_districts(bronze, zone_rules)


def learned_market_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster sale listings into six segments by size and price per square metre."""
    return segments.assign_market_segments(read_silver(spark, sf_dir))


def learned_price_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each district's forecast and actual price per square metre for Q4 2025."""
    return forecast.forecast_prices(read_silver(spark, sf_dir), FORECAST_START)

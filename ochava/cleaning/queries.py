"""Named cleaning queries over an extracts directory."""

from pyspark.sql import DataFrame, SparkSession

from ochava.cleaning import currency_repair, exchange_rates, imputation, outliers
from ochava.settings import QUERY_SETTINGS
from ochava.sources.extracts import (
    read_bronze,
    read_fx_rates,
    read_silver,
    read_zone_rules,
)


def prices_at_daily_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert peso prices to USD at the exchange rate effective on their publication date."""
    bronze = read_bronze(spark, sf_dir)
    fx_rates = read_fx_rates(spark, sf_dir)
    return exchange_rates.prices_at_daily_rate(bronze, fx_rates, QUERY_SETTINGS)


def repair_wrong_currency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair prices and fees with a wrong currency or a misparsed thousands separator."""
    bronze = read_bronze(spark, sf_dir)
    fx_rates = read_fx_rates(spark, sf_dir)
    return currency_repair.repair_amounts(bronze, fx_rates, QUERY_SETTINGS)


def trim_prices_by_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove price outliers within each zone, operation type and room count."""
    bronze = read_bronze(spark, sf_dir)
    zone_rules = read_zone_rules(spark, sf_dir)
    return outliers.trim_outliers_by_zone(bronze, zone_rules, QUERY_SETTINGS)


def iterative_price_clipping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each district's prices per square metre after iterative sigma clipping."""
    bronze = read_bronze(spark, sf_dir)
    zone_rules = read_zone_rules(spark, sf_dir)
    return outliers.clip_unit_prices(bronze, zone_rules, QUERY_SETTINGS)


def impute_missing_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing covered areas and ages from similar listings."""
    return imputation.impute_attributes(read_silver(spark, sf_dir))

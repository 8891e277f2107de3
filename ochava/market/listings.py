"""Subsets of the silver table used to compute market metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.operators.ranking import first_per_group
from ochava.plans.gold import fill_features


def market_listings(silver: DataFrame) -> DataFrame:
    """Return listings with a district, operation and date, matching the semantic views."""
    has_required_fields = "partido IS NOT NULL AND tipo_operacion IS NOT NULL AND fecha_publicacion IS NOT NULL"
    return fill_features(silver.where(has_required_fields))


def unit_priced_listings(silver: DataFrame) -> DataFrame:
    """Return market listings with a positive price per square metre."""
    return market_listings(silver).where("precio_por_m2 > 0")


def current_listings(listings: DataFrame, *tie_breakers: str) -> DataFrame:
    """Deduplicate by URL, keeping the latest publication and breaking ties by lowest price."""
    order = [
        F.desc_nulls_last("fecha_publicacion"),
        *map(F.asc, ("precio_usd", *tie_breakers)),
    ]
    return first_per_group(listings, ["url"], order)

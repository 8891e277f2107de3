"""Approximate price quartiles and distinct ad counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.functions.keys import month_label
from ochava.market.listings import market_listings
from ochava.operators.sketches import (
    distinct_sketch,
    group_with_salt,
    quantile_estimates,
)
from ochava.plans.silver import classify_zones
from ochava.rules import ZoneRule

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def estimate_price_quartiles(silver: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate each operation type's price quartiles by district, by region and overall.

    A null grouping column marks a rollup row.
    """
    group_cols = ["tipo_operacion", "region", "partido"]
    quartiles = quantile_estimates(
        F.col("precio_usd"), list(_QUARTILES.values()), rank_error
    )
    quartile_cols = (
        F.col("quartiles")[index].alias(name) for index, name in enumerate(_QUARTILES)
    )
    return (
        market_listings(silver)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(F.count("*").alias("listings"), quartiles.alias("quartiles"))
        .select(*group_cols, "listings", *quartile_cols)
    )


def build_ad_sketches(bronze: DataFrame, zone_rules: Sequence[ZoneRule]) -> DataFrame:
    """Build an HLL sketch of URLs and a row count for each region and ingestion month."""
    month = F.trunc(F.col("ingestion_timestamp").cast("date"), "MM")
    zoned_df = classify_zones(bronze.where("url IS NOT NULL"), zone_rules)
    return (
        group_with_salt(
            zoned_df.select("url", "region", month.alias("month")), "region", "month"
        )
        .agg(F.count("*").alias("n"), distinct_sketch(F.col("url")).alias("sketch"))
        .groupBy("region", "month")
        .agg(
            F.sum("n").alias("row_count"), F.hll_union_agg("sketch").alias("url_sketch")
        )
        .select(
            "region",
            month_label(F.col("month")).alias("anio_mes"),
            "row_count",
            "url_sketch",
        )
    )


def estimate_distinct_ads(sketches_df: DataFrame) -> DataFrame:
    """Merge HLL sketches to estimate distinct ads over a cube of region and month.

    A null grouping column marks a rollup row.
    """
    return sketches_df.cube("region", "anio_mes").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("url_sketch")).alias("approx_urls"),
    )

"""Listing prices relative to their peer group median."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.functions.arithmetic import quotient, stable_quotient
from ochava.market.listings import current_listings, unit_priced_listings
from ochava.operators.lookup import as_lookup
from ochava.operators.quantiles import RATIO_RESOLUTION, exact_median
from ochava.operators.ranking import top_per_group
from ochava.rules import SALE
from ochava.sources.scratch import materialize


def _with_peer_stats(listings: DataFrame, peer_keys: list[str]) -> DataFrame:
    """Add ``peer_count``, ``peer_median_m2`` and the listing's ``price_ratio`` to that median."""
    medians = exact_median(listings, "precio_por_m2", peer_keys, rescan=True).select(
        *peer_keys,
        F.col("value_count").alias("peer_count"),
        F.col("median").alias("peer_median_m2"),
    )
    ratio = stable_quotient(F.col("precio_por_m2"), F.col("peer_median_m2"))
    return listings.join(as_lookup(medians), peer_keys).withColumn("price_ratio", ratio)


def feature_premium(silver: DataFrame) -> DataFrame:
    """Compute prices by condition and parking, relative to peers by district and room count."""
    feature_cols = ["tipo_operacion", "estado", "cochera"]
    peer_keys = ["partido", "tipo_operacion", "ambientes"]
    relative_prices = _with_peer_stats(unit_priced_listings(silver), peer_keys)
    medians = exact_median(
        relative_prices,
        "price_ratio",
        feature_cols,
        rescan=True,
        resolution=RATIO_RESOLUTION,
    )
    return medians.select(
        *feature_cols,
        F.col("value_count").alias("listings"),
        quotient(F.col("value_sum"), F.col("value_count")).alias("mean_relative_price"),
        F.col("median").alias("median_relative_price"),
    )


def underpriced(
    silver: DataFrame, max_per_district: int = 10, min_peers: int = 5
) -> DataFrame:
    """Return each district's current sale listings priced furthest below their peer median."""
    sales = unit_priced_listings(silver).where(F.col("tipo_operacion") == SALE)
    peer_keys = ["partido", "ambientes"]
    current_sales = current_listings(sales, "propiedad_id").select(
        *peer_keys, "propiedad_id", "url", "precio_usd", "precio_por_m2"
    )
    offers = _with_peer_stats(materialize(current_sales), peer_keys)
    below_median = offers.where(
        (F.col("peer_count") >= min_peers) & (F.col("price_ratio") < 1)
    )
    rank_order = [F.asc("price_ratio"), F.asc("url")]
    ranked = top_per_group(
        below_median, ["partido"], rank_order, max_per_district, "bargain_rank"
    )
    return ranked.select(
        "partido",
        "bargain_rank",
        "propiedad_id",
        "url",
        "ambientes",
        "precio_usd",
        F.col("peer_median_m2").cast("double"),
        "price_ratio",
    )

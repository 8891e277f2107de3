"""Exact property matching on operation, address and area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.functions.parsing import normalize_text, parse_number
from ochava.operators.barriers import keep_where
from ochava.operators.components import connected_components
from ochava.operators.lookup import as_lookup
from ochava.rules import NO_STREET
from ochava.sources.scratch import materialize

FINGERPRINT_COLUMNS = ["tipo_operacion", "calle", "numero", "piso", "m2_totales"]


def fingerprint_listings(listings: DataFrame) -> DataFrame:
    """Normalize addresses of prepared listings and keep those with a complete address and area."""
    street_number = F.col("numero")
    normalized = listings.withColumns(
        {
            "calle": normalize_text(F.col("calle")),
            "numero": parse_number(street_number, "double"),
            "piso": F.coalesce(normalize_text(F.col("piso")), F.lit("")),
        }
    )
    has_street = ~F.col("calle").isin("", NO_STREET)
    has_number = street_number.between(1, 99_999) & (
        street_number == F.rint(street_number)
    )
    valid_listings = keep_where(
        normalized, has_street & has_number & (F.col("m2_totales") > 0)
    )
    return valid_listings.withColumn("numero", street_number.try_cast("int"))


def cross_listings(listings: DataFrame) -> DataFrame:
    """Return properties listed under multiple URLs, with their canonical URL and price range."""
    return (
        fingerprint_listings(listings)
        .groupBy(*FINGERPRINT_COLUMNS, "url")
        .agg(
            F.min("precio_usd").alias("min_price"),
            F.max("precio_usd").alias("max_price"),
        )
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.count("*").alias("url_count"),
            F.min("url").alias("kept_url"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
        .where("url_count > 1")
    )


def ad_clusters(listings: DataFrame) -> DataFrame:
    """Cluster URLs into connected components based on shared fingerprints.

    Each URL is linked to its fingerprint's minimum URL instead of to every other URL, so the
    number of edges never exceeds the number of observations.
    """
    fingerprints = materialize(
        fingerprint_listings(listings).select(*FINGERPRINT_COLUMNS, "url").distinct()
    )
    hubs = fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("url").alias("hub"), F.count("*").alias("urls")
    )
    edges = fingerprints.join(
        as_lookup(hubs.where("urls > 1")), FINGERPRINT_COLUMNS
    ).select("url", "hub")

    members = connected_components(edges).withColumnRenamed("node", "url")
    clusters = members.groupBy("component").agg(
        F.min("url").alias("cluster_url"), F.count("*").alias("cluster_size")
    )
    return (
        listings.select("url")
        .distinct()
        .join(members.join(as_lookup(clusters), "component"), "url", "left")
        .select(
            "url",
            F.coalesce("cluster_url", "url").alias("cluster_url"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def supply_inflation(listings: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count ``ads`` and distinct ``clusters`` per group and compute the share of duplicate ads."""
    return (
        listings.select(*group_keys, "url")
        .distinct()
        .join(ad_clusters(listings), "url")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("ads"), F.count_distinct("cluster_url").alias("clusters")
        )
        .withColumn("surplus_share", F.expr("(ads - clusters) / ads"))
    )

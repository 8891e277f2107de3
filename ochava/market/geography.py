"""Supply and price metrics by geographic area."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ochava.functions.zones import region_to_city
from ochava.market.listings import market_listings, unit_priced_listings
from ochava.operators.quantiles import exact_median, overlapping_medians
from ochava.operators.reshape import stack_measures, value_where
from ochava.rules import RENT, UNKNOWN_ZONE

_HIERARCHY = ("ciudad", "region", "partido")


def _rollup_levels(zone: Column, *extra_cols: str) -> Column:
    """Return a district's four rollup keys: whole market, city, region and district."""

    def build_level_key(depth: int) -> Column:
        group_cols = _HIERARCHY[:depth]
        fields = (
            F.when(F.lit(name in group_cols), zone[name]).alias(name)
            for name in _HIERARCHY
        )
        return F.struct(
            *extra_cols,
            F.lit(group_cols[-1] if group_cols else "total").alias("geo_level"),
            *fields,
        )

    return F.array(*map(build_level_key, range(len(_HIERARCHY) + 1)))


def geo_rollup(silver: DataFrame) -> DataFrame:
    """Compute listing counts, ad counts and median prices per operation at each geographic level.

    Each median is computed from the underlying listings, not from lower-level medians.
    """
    listings = market_listings(silver).withColumn(
        "ciudad", region_to_city(F.col("region"))
    )
    zone = F.struct(*_HIERARCHY)
    rollup_keys = ["tipo_operacion", "geo_level", *_HIERARCHY]

    measures = {
        "median_price": F.col("precio_usd"),
        "median_price_m2": F.col("precio_por_m2"),
    }
    medians = overlapping_medians(
        stack_measures(listings, ["tipo_operacion", *_HIERARCHY], measures),
        "value",
        ["tipo_operacion", "measure", *_HIERARCHY],
        _rollup_levels(zone, "tipo_operacion", "measure"),
    )
    # Shuffle URLs once for all levels. The zone rules bound the size of each ad's collected set.
    levels_per_zone = F.transform("zones", lambda ad_zone: _rollup_levels(ad_zone))
    ad_counts = (
        listings.groupBy("tipo_operacion", "url")
        .agg(F.sort_array(F.collect_set(zone)).alias("zones"))
        .groupBy("tipo_operacion", "zones")
        .count()
        .select("*", F.inline(F.array_distinct(F.flatten(levels_per_zone))))
    )
    return (
        medians.unionByName(ad_counts, allowMissingColumns=True)
        .groupBy(*rollup_keys)
        .agg(
            value_where("value_count", measure="median_price").alias("listings"),
            F.sum("count").alias("url_count"),
            *(
                value_where("median", measure=name).cast("double").alias(name)
                for name in measures
            ),
        )
    )


def price_histogram(
    silver: DataFrame, rent_band_width: int = 50, sale_band_width: int = 10_000
) -> DataFrame:
    """Compute each price band's listing count, share and cumulative share by region and operation."""
    width = F.when(F.col("tipo_operacion") == RENT, rent_band_width).otherwise(
        sale_band_width
    )
    band_start = (F.col("precio_usd") - F.pmod("precio_usd", width)).cast("bigint")
    market_window = Window.partitionBy("region", "tipo_operacion")
    total = F.sum("listings").over(market_window)
    return (
        market_listings(silver)
        .groupBy("region", "tipo_operacion", band_start.alias("band_start"))
        .agg(F.count("*").alias("listings"))
        .withColumns(
            {
                "share": F.col("listings") / total,
                "cumulative_share": F.sum("listings").over(
                    market_window.orderBy("band_start")
                )
                / total,
            }
        )
    )


def district_ranking(silver: DataFrame) -> DataFrame:
    """Rank districts by quarterly median price per square metre, with the prior quarter's rank."""
    listings = (
        unit_priced_listings(silver)
        .where(F.col("partido") != UNKNOWN_ZONE)
        .withColumns(
            {
                "anio": F.year("fecha_publicacion"),
                "trimestre": F.quarter("fecha_publicacion"),
            }
        )
    )
    quarter_keys = ["tipo_operacion", "anio", "trimestre"]
    rank_window = Window.partitionBy(*quarter_keys).orderBy(F.desc("median"))
    previous_quarter_window = (
        Window.partitionBy("tipo_operacion", "partido")
        .orderBy(F.col("anio") * 4 + F.col("trimestre"))
        .rangeBetween(-1, -1)
    )
    return (
        exact_median(listings, "precio_por_m2", [*quarter_keys, "partido"], rescan=True)
        .select(
            *quarter_keys,
            "partido",
            F.col("value_count").alias("listings"),
            F.col("median").cast("double").alias("median_price_m2"),
            F.rank().over(rank_window).alias("price_rank"),
        )
        .withColumn("previous_rank", F.max("price_rank").over(previous_quarter_window))
    )

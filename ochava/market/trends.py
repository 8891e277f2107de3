"""Monthly and rolling trends in price per square metre."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ochava.functions.arithmetic import quotient
from ochava.functions.keys import month_label, month_index
from ochava.market.listings import unit_priced_listings
from ochava.operators.quantiles import exact_median, overlapping_medians


def monthly_medians(silver: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute ``listings`` and ``median_price_m2`` per group and ``month`` (its first day)."""
    listings = unit_priced_listings(silver).withColumn(
        "month", F.trunc("fecha_publicacion", "MM")
    )
    return exact_median(
        listings, "precio_por_m2", [*group_keys, "month"], rescan=True
    ).select(
        *group_keys,
        "month",
        F.col("value_count").alias("listings"),
        F.col("median").cast("double").alias("median_price_m2"),
    )


def monthly_trend(silver: DataFrame) -> DataFrame:
    """Compare each region's monthly median with those one and twelve calendar months earlier."""
    market_keys = ["region", "tipo_operacion"]
    month_window = Window.partitionBy(*market_keys).orderBy(month_index(F.col("month")))

    def compute_price_ratio(months_ago: int) -> Column:
        prior_median = F.max("median_price_m2").over(
            month_window.rangeBetween(-months_ago, -months_ago)
        )
        return F.col("median_price_m2") / prior_median

    return monthly_medians(silver, market_keys).select(
        *market_keys,
        month_label(F.col("month")).alias("anio_mes"),
        "listings",
        "median_price_m2",
        compute_price_ratio(1).alias("ratio_to_last_month"),
        compute_price_ratio(12).alias("ratio_to_last_year"),
    )


def rolling_price(silver: DataFrame, days: int = 30) -> DataFrame:
    """Compute each district's mean and median unit price over a trailing window of ``days`` days."""
    market_keys = ["partido", "tipo_operacion"]
    listings = unit_priced_listings(silver).withColumnRenamed(
        "fecha_publicacion", "fecha"
    )
    day_keys = [*market_keys, "fecha"]
    end_dates = (F.date_add("fecha", offset).alias("fecha") for offset in range(days))
    windows = F.array(*(F.struct(*market_keys, end_date) for end_date in end_dates))
    # Use fewer bins because each day's bins are replicated to every window containing that day.
    medians = overlapping_medians(
        listings, "precio_por_m2", day_keys, windows, resolution=48
    )
    daily_counts = listings.groupBy(*day_keys).agg(F.count("*").alias("listings"))
    return daily_counts.join(medians, day_keys).select(
        *day_keys,
        "listings",
        F.col("value_count").alias(f"listings_{days}d"),
        quotient(F.col("value_sum"), F.col("value_count")).alias(
            f"mean_price_m2_{days}d"
        ),
        F.col("median").cast("double").alias(f"median_price_m2_{days}d"),
    )

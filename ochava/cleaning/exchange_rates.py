"""Convert peso prices to USD at the exchange rate on the publication date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ochava.functions.money import is_pesos, price_to_usd
from ochava.functions.parsing import AMOUNT_TYPE
from ochava.operators.lookup import broadcast_if_small
from ochava.plans.silver import priced_listings
from ochava.settings import LoadSettings
from ochava.sources.scratch import materialize


def build_rate_calendar(fx_rates: DataFrame) -> DataFrame:
    """Return the effective rate and ``rate_date`` for each ``day`` in the quoted date range.

    Each day uses its last published positive quote. Days without one are forward-filled.
    """
    latest_rate = F.max(F.struct("published_at", "ars_per_usd"))["ars_per_usd"]
    next_rate_date = F.lead("rate_date").over(Window.orderBy("rate_date"))
    return (
        fx_rates.where("ars_per_usd > 0")
        .groupBy("rate_date")
        .agg(latest_rate.alias("ars_per_usd"))
        .withColumn("last_day", F.coalesce(F.date_sub(next_rate_date, 1), "rate_date"))
        .selectExpr(
            "explode(sequence(rate_date, last_day)) AS day", "rate_date", "ars_per_usd"
        )
    )


def with_daily_rate(
    listings: DataFrame, fx_rates: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Add the ``rate_date`` and ``ars_per_usd`` effective on each listing's publication date.

    Expanding the rates to one row per day turns the as-of join into an equi-join. Listings that
    predate the first quote get a null ``rate_date`` and the fixed rate from ``settings``.
    """
    calendar_df = materialize(build_rate_calendar(fx_rates))
    last_rate_date = calendar_df.agg(F.max("day")).scalar()
    fixed_rate = F.lit(settings.ars_per_usd).cast(AMOUNT_TYPE)
    return (
        listings.withColumn("day", F.least("fecha_publicacion", last_rate_date))
        .join(broadcast_if_small(calendar_df), "day", "left")
        .withColumn("ars_per_usd", F.coalesce("ars_per_usd", fixed_rate))
        .drop("day")
    )


def prices_at_daily_rate(
    bronze: DataFrame, fx_rates: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Return each listing's price at the fixed and daily rates; USD listings get a null rate."""
    currency = F.col("moneda")
    in_pesos = is_pesos(currency)
    return with_daily_rate(
        priced_listings(bronze, settings), fx_rates, settings
    ).select(
        "id",
        "url",
        "fecha_publicacion",
        "precio_usd",
        F.when(in_pesos, F.col("rate_date")).alias("rate_date"),
        F.when(in_pesos, F.col("ars_per_usd")).alias("ars_per_usd"),
        F.when(in_pesos, price_to_usd(F.col("precio"), currency, F.col("ars_per_usd")))
        .otherwise(F.col("precio_usd"))
        .alias("precio_usd_daily"),
    )

"""Rental yield and tenant cost metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.functions.arithmetic import quotient
from ochava.market.listings import market_listings
from ochava.operators.quantiles import exact_median
from ochava.operators.reshape import stack_measures, value_where
from ochava.rules import RENT, SALE


def yield_by_rooms(silver: DataFrame) -> DataFrame:
    """Compute gross rental yield and payback period by year, district and room count."""
    segment_keys = ["anio", "partido", "ambientes"]
    listings = market_listings(silver).withColumn("anio", F.year("fecha_publicacion"))
    sale_price = F.col("median_sale")
    annual_rent = 12 * F.col("median_rent")
    return (
        exact_median(
            listings, "precio_usd", [*segment_keys, "tipo_operacion"], rescan=True
        )
        .groupBy(*segment_keys)
        .agg(
            value_where("value_count", tipo_operacion=SALE).alias("sale_listings"),
            value_where("value_count", tipo_operacion=RENT).alias("rent_listings"),
            value_where("median", tipo_operacion=SALE)
            .cast("double")
            .alias("median_sale"),
            value_where("median", tipo_operacion=RENT)
            .cast("double")
            .alias("median_rent"),
        )
        .where("sale_listings > 0 AND rent_listings > 0")
        .withColumns(
            {
                "gross_yield_pct": 100 * quotient(annual_rent, sale_price),
                "payback_years": quotient(sale_price, annual_rent),
            }
        )
    )


def fee_burden(silver: DataFrame) -> DataFrame:
    """Summarize monthly fees and their share of total rental cost by district.

    Zero fees may be missing values, and fees above the rent are usually pesos mislabelled as
    dollars. Both are counted but excluded from the medians and the fee share.
    """
    district_keys = ["region", "partido"]
    rent = F.col("precio_usd")
    fee = F.col("expensas_usd")
    rentals = market_listings(silver).where(
        (F.col("tipo_operacion") == RENT) & (rent > 0)
    )
    has_valid_fee = (fee > 0) & (fee <= rent)

    counts = rentals.groupBy(*district_keys).agg(
        F.count("*").alias("listings"),
        F.count_if(fee <= 0).alias("no_fee_listings"),
        F.count_if(fee > rent).alias("suspect_listings"),
        F.count_if(has_valid_fee).alias("fee_listings"),
    )
    costs = stack_measures(
        rentals.where(has_valid_fee), district_keys, {"fee": fee, "total": rent + fee}
    )
    medians = (
        exact_median(costs, "value", [*district_keys, "measure"], rescan=True)
        .groupBy(*district_keys)
        .agg(
            value_where("median", measure="fee").cast("double").alias("median_fee"),
            value_where("median", measure="total")
            .cast("double")
            .alias("median_total_cost"),
            quotient(
                value_where("value_sum", measure="fee"),
                value_where("value_sum", measure="total"),
            ).alias("fee_share"),
        )
    )
    return counts.join(medians, district_keys, "left")

"""Forecasts of each district's monthly median price per square metre."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ochava.functions.keys import month_label, month_index
from ochava.market.trends import monthly_medians
from ochava.sources.scratch import materialize

_MARKET = ["partido", "tipo_operacion"]
# Ridge penalty that shrinks the growth rate towards zero when there are few listings.
_GROWTH_DAMPING = 100


def _fit_trends(history_df: DataFrame, half_life_months: float) -> DataFrame:
    """Fit each market's log price ``level`` at offset 0 and its monthly ``growth``."""
    weight = F.col("listings") * F.pow(0.5, -F.col("offset") / half_life_months)
    offset = F.col("offset")
    log_price = F.ln("median_price_m2")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def weighted_comoment(value: Column) -> Column:
        return F.sum(weight) * (
            weighted_mean(offset * value) - weighted_mean(offset) * weighted_mean(value)
        )

    operation_window = Window.partitionBy("tipo_operacion")
    regularized_sum_squares = F.sum("spread").over(operation_window) + _GROWTH_DAMPING
    growth = F.sum("covariation").over(operation_window) / regularized_sum_squares
    return (
        history_df.groupBy(*_MARKET)
        .agg(
            weighted_mean(offset).alias("mean_offset"),
            weighted_mean(log_price).alias("mean_log_price"),
            weighted_comoment(log_price).alias("covariation"),
            weighted_comoment(offset).alias("spread"),
        )
        .withColumn("growth", growth)
        .selectExpr(
            *_MARKET, "growth", "mean_log_price - growth * mean_offset AS level"
        )
    )


def forecast_prices(
    silver_df: DataFrame,
    first_month: date,
    horizon_months: int = 3,
    half_life_months: float = 18,
) -> DataFrame:
    """Forecast ``horizon_months`` months starting at ``first_month``, alongside actual medians.

    A single district has too few monthly listings to estimate a trend, so each has its own
    intercept and the growth rate is pooled per operation type. Months are weighted by listing count
    with exponential time decay. Only months before ``first_month`` are used for training.
    """
    start_date = F.lit(first_month.replace(day=1))
    medians_df = materialize(monthly_medians(silver_df, _MARKET)).withColumn(
        "offset", month_index(F.col("month")) - month_index(start_date)
    )
    return (
        _fit_trends(medians_df.where("offset < 0"), half_life_months)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(horizon_months - 1)))
        )
        .join(medians_df, [*_MARKET, "offset"], "left")
        .select(
            *_MARKET,
            month_label(F.add_months(start_date, "offset")).alias("anio_mes"),
            F.col("median_price_m2").alias("actual_price_m2"),
            F.expr("exp(level + growth * offset)").alias("forecast_price_m2"),
        )
    )

"""Monthly price indices that control for changes in the mix of listed properties."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ochava.functions.arithmetic import quotient
from ochava.functions.keys import month_label
from ochava.market.listings import unit_priced_listings
from ochava.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_MARKET = ["region", "tipo_operacion"]


def mix_adjusted_index(silver: DataFrame) -> DataFrame:
    """Index each month's unit prices against those expected for its district and room count mix."""
    stratum_keys = [*_MARKET, "partido", "ambientes"]
    stratum_window = Window.partitionBy(*stratum_keys)
    stratum_mean = quotient(
        F.sum("asked").over(stratum_window), F.sum("listings").over(stratum_window)
    )
    return (
        unit_priced_listings(silver)
        .groupBy(*stratum_keys, F.trunc("fecha_publicacion", "MM").alias("month"))
        .agg(F.count("*").alias("listings"), F.sum("precio_por_m2").alias("asked"))
        .withColumn("expected", F.col("listings") * stratum_mean)
        .groupBy(*_MARKET, month_label(F.col("month")).alias("anio_mes"))
        .agg(
            F.sum("listings").alias("listings"),
            (100 * quotient(F.sum("asked"), F.sum("expected"))).alias("price_index"),
        )
    )


def _aggregate_price_changes(silver: DataFrame) -> DataFrame:
    """Count and sum log price changes between an ad's successive months, by market and month pair."""
    ad_history_window = Window.partitionBy(*_MARKET, "url").orderBy("later")
    return (
        silver.where("precio_usd > 0 AND tipo_operacion IS NOT NULL")
        .where("fecha_publicacion IS NOT NULL")
        .groupBy(*_MARKET, "url", F.trunc("fecha_publicacion", "MM").alias("later"))
        .agg(F.log(F.min("precio_usd")).alias("log_price"))
        .withColumns(
            {
                "earlier": F.lag("later").over(ad_history_window),
                "change": F.col("log_price")
                - F.lag("log_price").over(ad_history_window),
            }
        )
        .where("earlier IS NOT NULL")
        .groupBy(*_MARKET, "earlier", "later")
        .agg(F.count("*").alias("pairs"), F.sum("change").alias("change"))
    )


def _fit_month_effects(market: tuple, moves: pd.DataFrame) -> pd.DataFrame:
    """Fit one market's month effects by least squares.

    The matrix of the normal equations is the Laplacian of the graph of months.
    """
    months, month_indices = np.unique(
        np.concatenate([moves.earlier, moves.later]), return_inverse=True
    )
    earlier, later = month_indices.reshape(2, -1)
    num_months = len(months)
    adjacency = np.zeros((num_months, num_months))
    adjacency[earlier, later] = adjacency[later, earlier] = moves.pairs
    pair_count = adjacency.sum(axis=1)
    net_change = np.bincount(later, moves.change, num_months) - np.bincount(
        earlier, moves.change, num_months
    )

    is_connected = np.arange(num_months) == 0
    while (frontier := adjacency[is_connected].any(axis=0) & ~is_connected).any():
        is_connected |= frontier
    free_idx = np.flatnonzero(is_connected)[1:]
    effects = np.zeros(num_months)
    laplacian = np.diag(pair_count) - adjacency
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], net_change[free_idx]
    )

    fitted = {
        "month": months,
        "pair_count": pair_count.astype("int64"),
        "effect": effects,
    }
    return pd.DataFrame({**dict(zip(_MARKET, market)), **fitted})[is_connected]


def repeat_listing_index(silver: DataFrame) -> DataFrame:
    """Fit a repeat-sales index to individual ads' price changes (Bailey, Muth and Nourse, 1963).

    The index is 100 in each market's first month and covers only the months connected to it through
    repeat listings. Spark aggregates the ads to one row per month pair, so the size of each
    market's regression depends only on the number of months.
    """
    schema = "region string, tipo_operacion string, month date, pair_count bigint, effect double"
    return (
        _aggregate_price_changes(silver)
        .groupBy(*_MARKET)
        .applyInPandas(_fit_month_effects, schema)
        .select(
            *_MARKET,
            month_label(F.col("month")).alias("anio_mes"),
            "pair_count",
            (100 * F.exp("effect")).alias("price_index"),
        )
    )

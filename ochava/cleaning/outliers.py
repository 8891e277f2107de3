"""Outlier removal per market segment rather than per operation type."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.functions.arithmetic import stable_quotient
from ochava.functions.attributes import bucket_rooms
from ochava.operators.trimming import trim_by_group_percentile
from ochava.plans.silver import classify_zones, prepare_listings
from ochava.rules import ZoneRule
from ochava.settings import LoadSettings
from ochava.sources.scratch import materialize

_DISTRICT_MARKET_KEYS = ["partido", "tipo_operacion"]


def trim_outliers_by_zone(
    bronze: DataFrame, zone_rules: Sequence[ZoneRule], settings: LoadSettings
) -> DataFrame:
    """Keep listings within the price percentile bounds for their zone, operation and room count."""
    group_cols = ["region", "partido", "tipo_operacion", "ambientes"]
    listings = classify_zones(
        prepare_listings(bronze, settings), zone_rules
    ).withColumn("ambientes", bucket_rooms(F.col("ambientes")))
    return trim_by_group_percentile(
        listings, "precio_usd", group_cols, settings.price_tails
    ).select(
        "id",
        "url",
        *group_cols,
        "precio_usd",
        F.col("low").cast("double").alias("p05_precio"),
        F.col("high").cast("double").alias("p95_precio"),
    )


def _sigma_clip_step(inliers_df: DataFrame, sigmas: float) -> DataFrame:
    """Compute each market's price statistics and clipping bounds for one iteration.

    Spark accumulates variance around the running mean, so it stays numerically stable however far
    the mean shifts when an outlier is removed. For the same reason, values are centred on the
    previous mean before averaging.
    """
    return (
        inliers_df.groupBy(*_DISTRICT_MARKET_KEYS)
        .agg(
            F.expr("coalesce(max(row_count), count(*)) AS row_count"),
            F.expr("count(*) AS kept_rows"),
            F.expr("min(price_m2) AS min_price_m2"),
            F.expr("max(price_m2) AS max_price_m2"),
            F.expr(
                "least(greatest(max(mean) + avg(x - mean), min(x)), max(x)) AS mean"
            ),
            F.expr(f"if(min(x) < max(x), {sigmas} * stddev_samp(x), NULL) AS reach"),
        )
        .selectExpr(
            "* EXCEPT (reach)",
            "greatest(ln(min_price_m2), mean - reach) AS low",
            "least(ln(max_price_m2), mean + reach) AS high",
        )
        .withColumn(
            "settled", F.expr("low = ln(min_price_m2) AND high = ln(max_price_m2)")
        )
    )


def clip_unit_prices(
    bronze: DataFrame,
    zone_rules: Sequence[ZoneRule],
    settings: LoadSettings,
    sigmas: float = 3,
) -> DataFrame:
    """Sigma-clip each district's log prices per square metre until convergence.

    A market's inliers always form a price interval, so the loop state is one row per market.
    There are at most two markets per zone rule, which makes that state safe to broadcast.
    Each iteration aggregates only the markets that have not yet converged.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation can remove every row"
        )
    price = F.col("precio_usd")
    area = F.col("m2_totales")
    prices_df = materialize(
        classify_zones(prepare_listings(bronze, settings), zone_rules)
        .withColumn(
            "price_m2", F.when((price > 0) & (area > 0), stable_quotient(price, area))
        )
        .select(*_DISTRICT_MARKET_KEYS, "price_m2")
    )
    prices_df = prices_df.where("price_m2 IS NOT NULL").withColumn(
        "x", F.ln("price_m2")
    )
    inliers_df = prices_df.withColumns(
        {"row_count": F.lit(None).cast("bigint"), "mean": F.lit(0.0)}
    )

    converged_dfs, unconverged_count = [], 0
    while True:
        state = _sigma_clip_step(inliers_df, sigmas).toArrow()
        if len(state) < unconverged_count:
            raise ArithmeticError("rounding errors clipped every price of a market")
        state_df = bronze.sparkSession.createDataFrame(state)
        converged_dfs.append(
            state_df.where("settled").withColumn("rounds", F.lit(len(converged_dfs)))
        )
        if not (unconverged_count := state["settled"].to_pylist().count(False)):
            break
        bounds_df = F.broadcast(state_df.where("NOT settled"))
        inliers_df = prices_df.join(bounds_df, _DISTRICT_MARKET_KEYS).where(
            "x BETWEEN low AND high"
        )

    return reduce(DataFrame.unionByName, converged_dfs).select(
        *_DISTRICT_MARKET_KEYS,
        "row_count",
        "kept_rows",
        "rounds",
        "min_price_m2",
        "max_price_m2",
        F.exp("mean").alias("typical_price_m2"),
    )

"""Price history, time on market and daily supply.

Observations are first deduplicated to one row per listing and day. Each listing's window partition
then has at most one row per calendar day, regardless of crawl frequency.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DATE_COLUMN = "fecha_publicacion"


def price_history(observations_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per listing, using the lowest price of each day."""
    date_window = Window.partitionBy("url").orderBy(_DATE_COLUMN)
    version_window = Window.partitionBy("url").orderBy("version_no")
    price_changed = ~F.col("precio_usd").eqNullSafe(
        F.lag("precio_usd").over(date_window)
    )
    return (
        observations_df.groupBy("url", _DATE_COLUMN)
        .agg(F.min("precio_usd").alias("precio_usd"))
        .where("precio_usd IS NOT NULL")
        .withColumn(
            "version_no", F.count_if(price_changed).over(date_window).cast("int")
        )
        .groupBy("url", "version_no", "precio_usd")
        .agg(F.min(_DATE_COLUMN).alias("valid_from"), F.count("*").alias("days_seen"))
        .select(
            "url",
            "version_no",
            "precio_usd",
            F.lag("precio_usd").over(version_window).alias("previous_price"),
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
            "days_seen",
        )
    )


def _sessionize_observations(
    observations_df: DataFrame, key_cols: Sequence[str], max_gap_days: int
) -> DataFrame:
    date_window = Window.partitionBy(*key_cols).orderBy(_DATE_COLUMN)
    gap_days = F.datediff(_DATE_COLUMN, F.lag(_DATE_COLUMN).over(date_window))
    return (
        observations_df.select(*key_cols, _DATE_COLUMN)
        .distinct()
        .withColumn("silence", F.when(gap_days > max_gap_days, gap_days))
        .withColumn("spell_no", (F.count("silence").over(date_window) + 1).cast("int"))
        .groupBy(*key_cols, "spell_no")
        .agg(
            F.min(_DATE_COLUMN).alias("first_day"),
            F.max(_DATE_COLUMN).alias("last_day"),
            (F.datediff(F.max(_DATE_COLUMN), F.min(_DATE_COLUMN)) + 1).alias(
                "days_listed"
            ),
            F.count("*").alias("days_seen"),
            F.max("silence").alias("days_off_market"),
        )
    )


def compute_market_spells(
    observations_df: DataFrame, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each listing into spells (active periods), split at gaps over ``max_gap_days``."""
    return _sessionize_observations(observations_df, ["url"], max_gap_days)


def estimate_time_on_market(
    observations_df: DataFrame, group_cols: Sequence[str], max_gap_days: int = 30
) -> DataFrame:
    """Estimate the fraction of spells longer than ``days_listed`` per group (Kaplan-Meier).

    Spells that may still be active at the latest ingestion are right-censored at their observed
    duration; a simple average would treat every new listing as a quick sale. Observations dated
    after their own ingestion date are invalid and are excluded.
    """
    ingestion_date = F.col("ingestion_timestamp").cast("date")
    latest_ingestion_date = observations_df.agg(F.max(ingestion_date)).scalar()
    duration_window = Window.partitionBy(*group_cols).orderBy("days_listed")
    at_risk_window = Window.partitionBy(*group_cols).orderBy(F.desc("days_listed"))
    return (
        _sessionize_observations(
            observations_df.where(F.col(_DATE_COLUMN) <= ingestion_date),
            [*group_cols, "url"],
            max_gap_days,
        )
        .withColumn(
            "is_over", F.datediff(latest_ingestion_date, "last_day") > max_gap_days
        )
        .groupBy(*group_cols, "days_listed")
        .agg(F.count("*").alias("at_risk"), F.count_if("is_over").alias("ended"))
        .withColumn("at_risk", F.sum("at_risk").over(at_risk_window))
        .withColumn(
            "still_listed",
            F.product(F.expr("1 - ended / at_risk")).over(duration_window),
        )
    )


def compute_active_supply(
    observations_df: DataFrame, group_cols: Sequence[str], active_days: int = 30
) -> DataFrame:
    """Count distinct active and newly active listings per day and group.

    Each observation keeps a listing active for ``active_days`` days. Overlapping periods are merged
    into spells, so the active count is a running total of spell start and end events.
    """
    events_sql = f"stack(2, first_day, 1, 1, date_add(last_day, {active_days}), 0, -1)"
    date_window = Window.partitionBy(*group_cols).orderBy("day")
    return (
        _sessionize_observations(observations_df, [*group_cols, "url"], active_days)
        .selectExpr(*group_cols, f"{events_sql} AS (day, entered, change)")
        .groupBy(*group_cols, "day")
        .agg(F.sum("entered").alias("entered"), F.sum("change").alias("change"))
        .withColumn("active_urls", F.sum("change").over(date_window))
        .withColumn("until", F.date_sub(F.lead("day").over(date_window), 1))
        .where("active_urls > 0")
        .withColumn("fecha", F.explode(F.sequence("day", "until")))
        .selectExpr(
            "fecha",
            *group_cols,
            "active_urls",
            "if(fecha = day, entered, 0) AS entered_urls",
        )
    )

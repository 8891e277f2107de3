"""Quality and drift metrics across bronze deliveries (batches sharing an ingestion timestamp)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ochava.functions.parsing import parse_date
from ochava.operators.lookup import broadcast_if_small
from ochava.operators.quantiles import running_totals
from ochava.plans.silver import passes_checks, prepare_listings, validity_checks
from ochava.settings import LoadSettings
from ochava.sources.scratch import materialize
from ochava.sources.tables import SOURCE_COLUMNS

_DELIVERY_COLUMN = "ingestion_timestamp"


def _count_resent_rows(bronze: DataFrame) -> DataFrame:
    """Count each delivery's duplicates of rows in earlier deliveries, shuffling only row hashes."""
    content_hash = F.unhex(F.sha2(F.to_json(F.array(*SOURCE_COLUMNS)), 256))
    is_resent = F.col(_DELIVERY_COLUMN) > F.min(_DELIVERY_COLUMN).over(
        Window.partitionBy("content")
    )
    return (
        bronze.groupBy(content_hash.alias("content"), _DELIVERY_COLUMN)
        .count()
        .withColumn("is_resent", is_resent)
        .where("is_resent")
        .groupBy(_DELIVERY_COLUMN)
        .agg(F.sum("count").alias("resent_rows"))
    )


def quality_trend(bronze: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Count files and total, malformed, valid, undated, late and re-sent rows per delivery."""
    delay_days = F.datediff(
        F.col(_DELIVERY_COLUMN).cast("date"), parse_date(F.col("fecha"))
    )
    counts = (
        bronze.withColumn("delay", delay_days)
        .groupBy(_DELIVERY_COLUMN)
        .agg(
            F.count_distinct("source_file").alias("file_count"),
            F.count("*").alias("row_count"),
            F.count("_rescued_data").alias("rescued_rows"),
            F.count_if(passes_checks(validity_checks())).alias("valid_rows"),
            F.count_if(F.isnull("delay")).alias("undated_rows"),
            F.count_if(F.col("delay") > late_after_days).alias("late_rows"),
        )
    )
    return counts.join(_count_resent_rows(bronze), _DELIVERY_COLUMN, "left").fillna(
        {"resent_rows": 0}
    )


def price_drift(bronze: DataFrame, settings: LoadSettings) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of successive deliveries' prices per operation."""
    delivery_key = ["tipo_operacion", _DELIVERY_COLUMN]
    price_counts = materialize(
        prepare_listings(bronze, settings)
        .groupBy(*delivery_key, "precio_usd")
        .agg(F.count("precio_usd").alias("copies"))
        .where("copies > 0")
    )
    delivery_window = Window.partitionBy("tipo_operacion").orderBy(_DELIVERY_COLUMN)
    deliveries = materialize(
        price_counts.groupBy(*delivery_key)
        .agg(F.sum("copies").alias("row_count"))
        .withColumn("previous_delivery", F.lag(_DELIVERY_COLUMN).over(delivery_window))
        .withColumn("next_delivery", F.lead(_DELIVERY_COLUMN).over(delivery_window))
    )

    # Emit each price twice: as its own delivery's sample and as the next delivery's baseline.
    stack_expr = f"stack(2, {_DELIVERY_COLUMN}, copies, 0L, next_delivery, 0L, copies)"
    paired_counts = (
        price_counts.join(broadcast_if_small(deliveries), delivery_key)
        .selectExpr(
            "tipo_operacion",
            "precio_usd",
            f"{stack_expr} AS ({_DELIVERY_COLUMN}, now, before)",
        )
        .where(F.isnotnull(_DELIVERY_COLUMN))
    )
    cdf_diff = F.abs(
        F.try_divide("now", "now_total") - F.try_divide("before", "before_total")
    )
    distances = (
        running_totals(paired_counts, delivery_key, "precio_usd", ["now", "before"])
        .groupBy(*delivery_key)
        .agg(F.max(cdf_diff).alias("distance"))
    )
    return deliveries.drop("next_delivery").join(distances, delivery_key)

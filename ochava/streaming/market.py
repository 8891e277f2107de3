"""Streaming market jobs: weekly aggregates and price outlier alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ochava.functions.arithmetic import quotient
from ochava.functions.parsing import AMOUNT_TYPE
from ochava.operators.lookup import broadcast_if_small
from ochava.operators.trimming import group_percentile_bounds
from ochava.plans.silver import classify_zones, dated_listings, prepare_listings
from ochava.rules import ZoneRule
from ochava.settings import LoadSettings
from ochava.sources.snapshots import SnapshotStore
from ochava.streaming.job import BronzeStreamJob


class WeeklyMarket(BronzeStreamJob):
    """Aggregate listing counts and prices by publication week, region and operation type.

    There is intentionally no watermark: rows arrive weeks late, and a single date decades in the
    future would advance it past every valid week. State stays small regardless, because it only
    grows with the number of weeks.
    """

    _STATE_PARTITIONS = 4
    _SCHEMA = (
        "week_start date, region string, tipo_operacion string, row_count bigint,"
        f" min_price {AMOUNT_TYPE}, max_price {AMOUNT_TYPE}, mean_price double"
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        settings: LoadSettings,
        zone_rules: Sequence[ZoneRule],
    ) -> None:
        super().__init__(spark, base_dir, settings)
        self.zone_rules = zone_rules
        self._table = SnapshotStore(spark, f"{base_dir}/table")

    def start(self, bronze_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a few state partitions, not the thousands a large batch needs."""
        conf_key = "spark.sql.shuffle.partitions"
        original_partitions = self.spark.conf.get(conf_key)
        # A streaming query copies the session config on start, so it is safe to restore afterwards.
        self.spark.conf.set(conf_key, self._STATE_PARTITIONS)
        try:
            return super().start(bronze_df, every)
        finally:
            self.spark.conf.set(conf_key, original_partitions)

    def _store(self, weekly_df: DataFrame, batch_id: int) -> None:
        # Rewrite replayed batches too: the aggregation state is only restored if the batch runs.
        self._table.write(weekly_df)

    def _writer(self, bronze_df: DataFrame) -> DataStreamWriter:
        price = F.col("precio_usd")
        weekly_df = (
            classify_zones(dated_listings(bronze_df, self.settings), self.zone_rules)
            .withColumn("week_start", F.trunc("fecha_publicacion", "WEEK"))
            .groupBy("week_start", "region", "tipo_operacion")
            .agg(
                F.count(price).alias("row_count"),
                F.min(price).alias("min_price"),
                F.max(price).alias("max_price"),
                quotient(F.sum(price), F.count(price)).alias("mean_price"),
            )
            .where("row_count > 0")
        )
        return weekly_df.writeStream.outputMode("complete").foreachBatch(self._store)

    def result(self) -> DataFrame:
        """Return the aggregates for all weeks processed so far."""
        return self._table.read(self._SCHEMA)


class OutlierAlerts(BronzeStreamJob):
    """Emit an alert for each incoming price that is ``low``, ``high`` or has ``no_history``.

    Price bounds per district and operation type are computed from ``silver`` on the first start
    and persisted, so later silver loads and restarts do not change them.
    """

    _MARKET = ["partido", "tipo_operacion"]
    _BOUND = "decimal(30,12)"
    _RANGE_SCHEMA = (
        f"partido string, tipo_operacion string, low {_BOUND}, high {_BOUND}"
    )
    _ALERT_SCHEMA = (
        "id string, url string, source_file string, partido string, tipo_operacion string,"
        f" precio_usd {AMOUNT_TYPE}, low_price double, high_price double, alert string"
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        settings: LoadSettings,
        zone_rules: Sequence[ZoneRule],
        silver: DataFrame,
    ) -> None:
        super().__init__(spark, base_dir, settings)
        self.zone_rules = zone_rules
        self.silver = silver

    def _usual_ranges(self) -> DataFrame:
        bounds_store = SnapshotStore(self.spark, f"{self.folder}/ranges")
        if bounds_store.current() is None:
            tails = self.settings.price_tails
            bounds_df = group_percentile_bounds(
                self.silver, "precio_usd", self._MARKET, tails
            )
            bounds_store.write(bounds_df.to(StructType.fromDDL(self._RANGE_SCHEMA)))
        return bounds_store.read(self._RANGE_SCHEMA)

    def _writer(self, bronze_df: DataFrame) -> DataStreamWriter:
        price = F.col("precio_usd")
        low = F.col("low")
        high = F.col("high")
        alert_type = (
            F.when(price < low, "low")
            .when(price > high, "high")
            .when(price.isNotNull() & low.isNull(), "no_history")
        )
        alerts_df = (
            classify_zones(prepare_listings(bronze_df, self.settings), self.zone_rules)
            .join(broadcast_if_small(self._usual_ranges()), self._MARKET, "left")
            .select(
                "id",
                "url",
                "source_file",
                *self._MARKET,
                "precio_usd",
                low.cast("double").alias("low_price"),
                high.cast("double").alias("high_price"),
                alert_type.alias("alert"),
            )
            .where("alert IS NOT NULL")
        )
        return alerts_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/alerts"
        )

    def result(self) -> DataFrame:
        """Return the alerts logged so far."""
        return self.spark.read.schema(self._ALERT_SCHEMA).parquet(
            f"{self.folder}/alerts"
        )

"""Stateful streaming jobs that track each ad's latest records, price changes and lifecycle."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from ochava.functions.arithmetic import quotient
from ochava.functions.parsing import AMOUNT_TYPE
from ochava.operators.reshape import stack_measures
from ochava.plans import silver
from ochava.settings import LoadSettings
from ochava.streaming.job import DELIVERY_COLUMN, AdEventJob, StatefulAdJob


class LatestListings(StatefulAdJob):
    """Maintains the latest record per URL and USD price, even with late or out-of-order data."""

    KEY = silver.LISTING_KEY
    STATE_SCHEMA = (
        f"url string, precio_usd {AMOUNT_TYPE}, fecha_publicacion date, id string,"
        f" tipo_operacion string, expensas_usd {AMOUNT_TYPE}, m2_totales {AMOUNT_TYPE},"
        f" m2_cubiertos {AMOUNT_TYPE}, sightings bigint"
    )
    _TIE_BREAKERS = (
        "id",
        "tipo_operacion",
        "expensas_usd",
        "m2_totales",
        "m2_cubiertos",
    )

    def _latest(self, df: DataFrame) -> DataFrame:
        # Structs compare field by field with nulls first; the isnull flags make nulls sort last.
        sort_keys = [
            (-F.unix_date("fecha_publicacion")).alias("age"),
            "fecha_publicacion",
        ]
        for name in self._TIE_BREAKERS:
            sort_keys += [F.isnull(name).alias(f"no_{name}"), name]
        value_columns = (
            f"latest.{name}" for name in ("fecha_publicacion", *self._TIE_BREAKERS)
        )
        latest = F.min(F.struct(*sort_keys)).alias("latest")
        deduplicated_df = df.groupBy(*self.KEY).agg(
            latest, F.sum("sightings").alias("sightings")
        )
        return deduplicated_df.select(*self.KEY, *value_columns, "sightings")

    def _reduce(self, bronze_df: DataFrame) -> DataFrame:
        listings_df = silver.priced_listings(bronze_df, self.settings)
        return self._latest(listings_df.withColumn("sightings", F.lit(1)))

    def _merge(self, state_df: DataFrame, updates_df: DataFrame, batch_id: int) -> None:
        self._state.upsert(self._latest(state_df.unionByName(updates_df)), batch_id)

    def result(self) -> DataFrame:
        """Return the latest records. ``sightings`` counts the occurrences of each URL and price."""
        return self._state.read()


class PriceChanges(AdEventJob):
    """Emits an event when an ad's minimum price has changed since its last priced delivery."""

    STATE_SCHEMA = f"url string, {DELIVERY_COLUMN} timestamp_ntz, price {AMOUNT_TYPE}"
    EVENT_SCHEMA = (
        f"url string, {DELIVERY_COLUMN} timestamp_ntz, previous_delivery timestamp_ntz,"
        f" old_price {AMOUNT_TYPE}, new_price {AMOUNT_TYPE}, price_ratio double"
    )

    def _reduce(self, bronze_df: DataFrame) -> DataFrame:
        return (
            silver.prepare_listings(bronze_df, self.settings)
            .groupBy(
                "url",
                F.col(DELIVERY_COLUMN).cast("timestamp_ntz").alias(DELIVERY_COLUMN),
            )
            .agg(F.min(F.nullif("precio_usd", F.lit(0))).alias("price"))
            .where("price IS NOT NULL")
        )

    def _comparisons(self, ad_window: WindowSpec) -> dict[str, Column]:
        return {"old_price": F.lag("price").over(ad_window)}

    def _events(self, timeline_df: DataFrame) -> DataFrame:
        return timeline_df.where("price != old_price").select(
            "url",
            DELIVERY_COLUMN,
            "previous_delivery",
            "old_price",
            F.col("price").alias("new_price"),
            quotient(F.col("price"), F.col("old_price")).alias("price_ratio"),
        )

    def _next_state(self, timeline_df: DataFrame) -> DataFrame:
        return timeline_df.where("next_delivery IS NULL").select(
            "url", DELIVERY_COLUMN, "price"
        )


class ListingLifecycle(AdEventJob):
    """Emits an event when an ad is first ``listed``, ``delisted`` for inactivity, or ``relisted``.

    Timeouts use event time (the latest delivery), not processing time, so replays are deterministic.
    """

    STATE_SCHEMA = f"url string, {DELIVERY_COLUMN} timestamp_ntz, delisted boolean"
    EVENT_SCHEMA = "url string, event_time timestamp_ntz, event_type string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: LoadSettings,
        inactivity_timeout: timedelta = timedelta(days=28),
    ) -> None:
        super().__init__(spark, folder, settings)
        self.silence = inactivity_timeout

    def _deadline(self, delivery_column: str = DELIVERY_COLUMN) -> Column:
        return F.col(delivery_column) + F.lit(self.silence)

    def _reduce(self, bronze_df: DataFrame) -> DataFrame:
        listings_df = silver.filter_valid_listings(bronze_df)
        return listings_df.select(
            "url", F.col(DELIVERY_COLUMN).cast("timestamp_ntz")
        ).distinct()

    def _is_due(self, updates_df: DataFrame) -> Column:
        return ~F.col("delisted") & (
            self._deadline() < updates_df.agg(F.max(DELIVERY_COLUMN)).scalar()
        )

    def _fell_silent(self, timeline_df: DataFrame) -> Column:
        latest_delivery = timeline_df.agg(F.max(DELIVERY_COLUMN)).scalar()
        return F.coalesce("next_delivery", latest_delivery) > self._deadline()

    def _events(self, timeline_df: DataFrame) -> DataFrame:
        seen_at = F.col(DELIVERY_COLUMN)
        was_delisted = F.col("delisted").eqNullSafe(True)
        event_times = {
            "listed": F.when(F.col("is_new") & F.isnull("previous_delivery"), seen_at),
            "relisted": F.when(seen_at > self._deadline("previous_delivery"), seen_at),
            "delisted": F.when(
                self._fell_silent(timeline_df) & ~was_delisted, self._deadline()
            ),
        }
        events_df = stack_measures(
            timeline_df, ["url"], event_times, name="event_type", value="event_time"
        )
        return events_df.where("event_time IS NOT NULL")

    def _next_state(self, timeline_df: DataFrame) -> DataFrame:
        delisted = self._fell_silent(timeline_df).alias("delisted")
        return timeline_df.where("next_delivery IS NULL").select(
            "url", DELIVERY_COLUMN, delisted
        )

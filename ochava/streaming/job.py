"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ochava.settings import LoadSettings
from ochava.sources.scratch import materialized
from ochava.sources.snapshots import append_batch, read_batches
from ochava.streaming.state import KeyedTable

DELIVERY_COLUMN = "ingestion_timestamp"


def start_stream(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"5 minutes"``, or else ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


class BronzeStreamJob(ABC):
    """Base class for jobs that incrementally maintain a result from a stream of bronze rows.

    The checkpoint, state and output are all stored in ``folder`` because they are only valid
    together. A new job on the same folder resumes from the existing checkpoint.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: LoadSettings
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings

    @abstractmethod
    def _writer(self, bronze_df: DataFrame) -> DataStreamWriter: ...

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, bronze_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming the stream; see :func:`start_stream`."""
        return start_stream(self._writer(bronze_df), f"{self.folder}/checkpoint", every)

    def catch_up(self, bronze_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(bronze_df).awaitTermination()
        return self.result()


class StatefulAdJob(BronzeStreamJob):
    """Base class for jobs that maintain per-ad state.

    Spark's arbitrary stateful operators send all rows for a key to one task, and the data is
    skewed: one sponsored ad can be a third of the stream. Each micro-batch is therefore
    pre-aggregated, and only the affected state rows are merged with it and written back.
    """

    KEY: tuple[str, ...] = ("url",)
    STATE_SCHEMA: str

    def __init__(
        self, spark: SparkSession, folder: str, settings: LoadSettings
    ) -> None:
        super().__init__(spark, folder, settings)
        self._state = KeyedTable(spark, f"{folder}/state", self.KEY, self.STATE_SCHEMA)

    @abstractmethod
    def _reduce(self, bronze_df: DataFrame) -> DataFrame:
        """Pre-aggregate a micro-batch to a few rows per ad."""

    @abstractmethod
    def _merge(self, state_df: DataFrame, updates_df: DataFrame, batch_id: int) -> None:
        """Merge the updates with the affected state rows and write the result."""

    def _is_due(self, updates_df: DataFrame) -> Column | None:
        """Return an optional predicate for state rows to process even if absent from the batch."""
        return None

    def absorb(self, bronze_df: DataFrame, batch_id: int) -> None:
        """Merge a bronze micro-batch into the state, unless it was already processed."""
        last_batch_id = self._state.last_batch()
        if last_batch_id < 0:
            # The state is empty on the first batch, so skip the key lookup.
            self._merge(self._state.read(), self._reduce(bronze_df), batch_id)
        elif last_batch_id < batch_id:
            with materialized(self._reduce(bronze_df)) as updates_df:
                affected_state_df = self._state.read(
                    updates_df, self._is_due(updates_df)
                )
                self._merge(affected_state_df, updates_df, batch_id)

    def _writer(self, bronze_df: DataFrame) -> DataStreamWriter:
        return bronze_df.writeStream.foreachBatch(self.absorb)


class AdEventJob(StatefulAdJob):
    """Emits events by comparing an ad's deliveries, which must arrive complete and in order.

    A delivery that is no newer than the ad's last processed one fails the job, because it could
    invalidate events that were already emitted.
    """

    EVENT_SCHEMA: str

    @abstractmethod
    def _events(self, timeline_df: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _next_state(self, timeline_df: DataFrame) -> DataFrame: ...

    def _comparisons(self, ad_window: WindowSpec) -> dict[str, Column]:
        """Return extra window columns to add to the timeline."""
        return {}

    def _timeline(self, state_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Union the state with the updates and add the previous and next delivery times per ad."""
        ad_window = Window.partitionBy("url").orderBy(DELIVERY_COLUMN, F.desc("is_new"))
        previous_delivery = F.lag(DELIVERY_COLUMN).over(ad_window)
        in_order = F.col("is_new") | previous_delivery.isNull()
        order_error = F.raise_error(
            F.concat(F.lit("a delivery came out of order for "), "url")
        )
        return (
            state_df.withColumn("is_new", F.lit(False))
            .unionByName(
                updates_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
            )
            .withColumns(
                {
                    "previous_delivery": F.when(in_order, previous_delivery).otherwise(
                        order_error
                    ),
                    "next_delivery": F.lead(DELIVERY_COLUMN).over(ad_window),
                    **self._comparisons(ad_window),
                }
            )
        )

    def _merge(self, state_df: DataFrame, updates_df: DataFrame, batch_id: int) -> None:
        with materialized(self._timeline(state_df, updates_df)) as timeline_df:
            # Write the events first: they cannot be recomputed once the state is updated.
            append_batch(self._events(timeline_df), f"{self.folder}/events", batch_id)
            self._state.upsert(self._next_state(timeline_df), batch_id)

    def result(self) -> DataFrame:
        """Return the events emitted so far."""
        return read_batches(self.spark, f"{self.folder}/events", self.EVENT_SCHEMA)

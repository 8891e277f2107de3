"""Loading the warehouse as CSV files arrive in the landing folder."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ochava.plans.bronze import BRONZE_TABLES
from ochava.plans.refresh import register_in_catalog, rebuild_tables
from ochava.rules import CleaningRules
from ochava.settings import LoadSettings
from ochava.sources.landing import check_files, read_lines, skipped_files, stream_lines
from ochava.sources.snapshots import SnapshotStore
from ochava.sources.tables import BRONZE, REJECTED_FILES
from ochava.sources.warehouse import Warehouse
from ochava.streaming.job import start_stream

DELIVERY_UNITS = ("microsecond", "second", "minute", "hour", "day", "week", "month")


def _report_skipped_files(warehouse: Warehouse, landing_folder: str) -> None:
    """Record each file that the file source ignores in the rejected files table, once only."""
    if (skipped_df := skipped_files(warehouse.spark, landing_folder)) is not None:
        unreported_df = skipped_df.join(
            warehouse.read(REJECTED_FILES), "source_file", "left_anti"
        )
        if not unreported_df.isEmpty():
            warehouse.append(
                REJECTED_FILES, unreported_df, f"skipped-{uuid.uuid4().hex}"
            )


def append_on_arrival(
    warehouse: Warehouse,
    landing_folder: str,
    every: str | None = None,
    windows_files: bool = False,
    **source_options: str,
) -> StreamingQuery:
    """Append each new file to bronze exactly once, or record it as rejected on header drift."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _report_skipped_files(warehouse, landing_folder)
        with check_files(batch_df) as checked_files:
            warehouse.append(
                REJECTED_FILES, checked_files.rejected(), f"append-{batch_id}"
            )
            warehouse.append(BRONZE, checked_files.records(), f"append-{batch_id}")

    warehouse.create(BRONZE_TABLES)
    _report_skipped_files(warehouse, landing_folder)
    lines_df = stream_lines(
        warehouse.spark, landing_folder, windows_files, **source_options
    )
    checkpoint_path = f"{warehouse.root}/streams/append/checkpoint"
    return start_stream(
        lines_df.writeStream.foreachBatch(process_batch), checkpoint_path, every
    )


def refresh_on_arrival(
    warehouse: Warehouse,
    landing_folder: str,
    rules: CleaningRules,
    settings: LoadSettings,
    every: str | None = None,
    delivery_unit: str = "microsecond",
    **source_options: str,
) -> StreamingQuery:
    """Rebuild every layer from the latest delivery that contains a valid file.

    A delivery is a full snapshot. It is re-read in full from the landing folder, so its files may
    span micro-batches. A micro-batch is committed only after its refresh completes, so an
    interrupted refresh is retried on restart.

    Args:
        delivery_unit: Files are grouped into deliveries by modification time truncated to this
            unit. Use ``hour`` or ``day`` if a delivery's files do not share the same timestamp.
    """
    if delivery_unit not in DELIVERY_UNITS:
        raise ValueError(
            f"delivery_unit must be one of {DELIVERY_UNITS}, got {delivery_unit!r}"
        )
    delivery_time = F.date_trunc(delivery_unit, "arrived_at")
    spark = warehouse.spark
    folder = f"{warehouse.root}/streams/refresh"
    high_watermark_store = SnapshotStore(spark, f"{folder}/delivery")

    def get_latest_delivery_micros(df: DataFrame) -> int | None:
        return df.agg(F.max(F.unix_micros(delivery_time))).first()[0]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _report_skipped_files(warehouse, landing_folder)
        with check_files(batch_df) as checked_files:
            warehouse.append(
                REJECTED_FILES, checked_files.rejected(), f"refresh-{batch_id}"
            )
            latest_micros = get_latest_delivery_micros(checked_files.accepted())
        high_watermark = get_latest_delivery_micros(
            high_watermark_store.read("arrived_at timestamp")
        )
        if latest_micros is None or (
            high_watermark is not None and latest_micros < high_watermark
        ):
            return

        latest_delivery = F.timestamp_micros(F.lit(latest_micros))
        high_watermark_store.write(
            spark.range(1, numPartitions=1).select(latest_delivery.alias("arrived_at"))
        )
        landing_df = read_lines(spark, landing_folder, settings.windows_files)
        with check_files(
            landing_df.where(delivery_time == latest_delivery)
        ) as delivery_files:
            warehouse.overwrite(BRONZE, delivery_files.records())
        rebuild_tables(warehouse, rules, settings)

    register_in_catalog(warehouse)
    _report_skipped_files(warehouse, landing_folder)
    lines_df = stream_lines(
        spark, landing_folder, settings.windows_files, **source_options
    )
    return start_stream(
        lines_df.writeStream.foreachBatch(process_batch), f"{folder}/checkpoint", every
    )

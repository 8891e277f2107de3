"""Ingest files from the landing folder into the bronze layer."""

from ochava.sources.landing import check_files, read_lines, skipped_files
from ochava.sources.tables import BRONZE, REJECTED_FILES
from ochava.sources.warehouse import Warehouse

BRONZE_TABLES = (BRONZE, REJECTED_FILES)


def load_bronze(
    warehouse: Warehouse, landing_folder: str, windows_files: bool = False
) -> None:
    """Overwrite bronze with the landing files' records, and record rejected or skipped files.

    Raw values are stored unchanged, along with the source file name and load timestamp.
    """
    spark = warehouse.spark
    with check_files(read_lines(spark, landing_folder, windows_files)) as batch:
        rejected, skipped = batch.rejected(), skipped_files(spark, landing_folder)
        if skipped is not None:
            rejected = rejected.unionByName(skipped)
        warehouse.commit(
            *warehouse.stage_all({BRONZE: batch.records(), REJECTED_FILES: rejected})
        )

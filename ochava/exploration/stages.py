"""Lightweight cleaning stages for exploratory data analysis (EDA).

The stages parse numbers strictly, convert pesos to approximate USD and trim price outliers. Unlike
the silver load, they keep invalid URLs, area outliers and duplicates so that EDA can measure them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.functions.money import price_to_usd_coarse
from ochava.functions.parsing import parse_unsigned_number
from ochava.operators.barriers import keep_where
from ochava.operators.profiling import row_counts
from ochava.operators.trimming import trim_by_group_percentile
from ochava.rules import OPERATIONS
from ochava.settings import LoadSettings

# Maps each numeric output column to its raw source column.
_NUMERIC_COLUMNS = {
    "precio": "precio",
    "ambientes": "ambientes",
    "m2_totales": "metros_cuadrados_totales",
    "m2_cubiertos": "metros_cuadrados_cubiertos",
    "antiguedad": "antiguedad",
}
_TEXT_COLUMNS = (
    "ubicacion",
    "expensas",
    "piso",
    "cochera",
    "estado",
    "url",
    "zona",
    "fecha",
)
_LINEAGE_COLUMNS = ("source_file", "ingestion_timestamp")


def parse_listings(bronze_df: DataFrame) -> DataFrame:
    """Parse numeric columns strictly, without dropping rows or converting currencies."""
    numeric_cols = (
        parse_unsigned_number(F.col(source)).alias(name)
        for name, source in _NUMERIC_COLUMNS.items()
    )
    return bronze_df.select(
        "id",
        "tipo_de_operacion",
        "moneda",
        *numeric_cols,
        *_TEXT_COLUMNS,
        *_LINEAGE_COLUMNS,
    )


def filter_priced_listings(parsed_df: DataFrame) -> DataFrame:
    """Keep sales and rentals with a positive price and a currency of exactly ``ARS`` or ``USD``."""
    is_supported = F.col("tipo_de_operacion").isin(*OPERATIONS) & F.col("moneda").isin(
        "ARS", "USD"
    )
    return keep_where(parsed_df.where(is_supported), F.col("precio") > 0)


@dataclass(frozen=True)
class CleaningStages:
    """Output of each EDA cleaning stage; prices in ``priced`` and ``trimmed`` are in USD."""

    raw: DataFrame
    parsed: DataFrame
    priced: DataFrame
    trimmed: DataFrame

    def publish(self, prefix: str = "eda_") -> None:
        """Register each stage as a session-scoped temp view, such as ``eda_parsed``."""
        for name, df in vars(self).items():
            df.createOrReplaceTempView(f"{prefix}{name}")

    def counts(self) -> DataFrame:
        """Return the row count after each stage."""
        stage_dfs = {
            (stage_no, name): df
            for stage_no, (name, df) in enumerate(vars(self).items(), start=1)
        }
        return row_counts(stage_dfs, ["stage_no", "stage"], "row_count")


def build_cleaning_stages(
    bronze_df: DataFrame, settings: LoadSettings
) -> CleaningStages:
    """Build the EDA cleaning stages for ``bronze_df``. All stages are evaluated lazily."""
    parsed_df = parse_listings(bronze_df)
    price_usd = price_to_usd_coarse(
        F.col("precio"), F.col("moneda"), settings.ars_per_usd
    )
    priced_df = (
        filter_priced_listings(parsed_df).withColumn("precio", price_usd).drop("moneda")
    )
    # Only two operation types pass the filter, so the bounds are always small enough to broadcast.
    trimmed_df = trim_by_group_percentile(
        priced_df,
        "precio",
        ["tipo_de_operacion"],
        settings.price_tails,
        lookup=F.broadcast,
    )
    return CleaningStages(
        bronze_df, parsed_df, priced_df, trimmed_df.select(*priced_df.columns)
    )

"""Named exploratory data analysis queries over a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ochava.exploration import reports
from ochava.exploration.stages import CleaningStages, build_cleaning_stages
from ochava.operators import profiling
from ochava.operators.trimming import group_percentile_bounds
from ochava.settings import QUERY_SETTINGS
from ochava.sources.extracts import read_bronze, read_extract
from ochava.sources.tables import BRONZE, SILVER

_DUPLICATE_KEY = ("precio", "url")


def _load_cleaning_stages(spark: SparkSession, sf_dir: str) -> CleaningStages:
    return build_cleaning_stages(read_bronze(spark, sf_dir), QUERY_SETTINGS)


def eda_clean_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned listings and register each cleaning stage as an ``eda_*`` temp view."""
    stages = _load_cleaning_stages(spark, sf_dir)
    stages.publish()
    return stages.trimmed


def eda_stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count after each EDA cleaning stage."""
    return _load_cleaning_stages(spark, sf_dir).counts()


def eda_price_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the USD price bounds used to trim outliers for each operation type."""
    priced_df = _load_cleaning_stages(spark, sf_dir).priced
    percentiles = QUERY_SETTINGS.price_tails
    bounds_df = group_percentile_bounds(
        priced_df, "precio", ["tipo_de_operacion"], percentiles
    )
    return bounds_df.withColumnsRenamed({"low": "p05", "high": "p95"})


def eda_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls in each bronze column and recommend how to handle them."""
    return reports.recommend_null_handling(read_bronze(spark, sf_dir))


def eda_schema_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return column names, types and value counts for the bronze and silver extracts."""
    bronze_profile_df, silver_profile_df = (
        profiling.schema_profile(read_extract(spark, sf_dir, table.name))
        .select(F.lit(table.name).alias("table_name"), "*")
        .drop("row_count")
        for table in (BRONZE, SILVER)
    )
    return bronze_profile_df.unionByName(silver_profile_df)


def eda_category_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frequency of each raw operation type, currency and condition value."""
    return reports.compute_category_distribution(read_bronze(spark, sf_dir))


def eda_rooms_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frequency of each raw room count value."""
    return reports.compute_rooms_distribution(read_bronze(spark, sf_dir))


def eda_frequent_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw zone values that account for at least 0.5% of bronze rows."""
    return reports.find_frequent_zones(read_bronze(spark, sf_dir))


def eda_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize raw prices by currency and operation type, with seven exact percentiles."""
    return reports.summarize_prices(read_bronze(spark, sf_dir))


def eda_area_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize total and covered areas after EDA cleaning, including tail percentiles."""
    return reports.summarize_areas(_load_cleaning_stages(spark, sf_dir).trimmed)


def eda_duplicate_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate listings by price and URL after EDA cleaning."""
    summary_df = profiling.duplicate_summary(
        _load_cleaning_stages(spark, sf_dir).trimmed, _DUPLICATE_KEY
    )
    return summary_df.toDF(
        "registros_repetidos", "total_registros_repetidos", "total_extras"
    )


def eda_top_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most duplicated (price, URL) pairs after EDA cleaning."""
    duplicates_df = profiling.top_duplicates(
        _load_cleaning_stages(spark, sf_dir).trimmed, _DUPLICATE_KEY, k=5
    )
    return duplicates_df.select(F.col("copies").alias("repetidos"), *_DUPLICATE_KEY)

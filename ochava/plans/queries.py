"""Warehouse jobs exposed as named queries over a directory of extracts.

Queries that load tables write to a temporary warehouse and read the result back.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ochava.market.listings import market_listings
from ochava.plans import dashboard, gold, incremental, refresh, silver, views
from ochava.rules import CAPITAL, SALE
from ochava.settings import QUERY_SETTINGS
from ochava.sources.extracts import (
    read_bronze,
    read_condition_labels,
    read_rules,
    read_silver,
    read_zone_rules,
)
from ochava.sources.scratch import materialize
from ochava.sources.tables import BRONZE, FACT, SILVER
from ochava.sources.warehouse import Warehouse

NORTHERN_SALES_WITH_PARKING = dashboard.Selection(
    regions=("gba zona norte", CAPITAL),
    operations=(SALE,),
    parking=True,
    first_day=date(2025, 7, 1),
    last_day=date(2025, 12, 31),
)


def _cleaned_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    bronze = read_bronze(spark, sf_dir)
    rules = read_rules(spark, sf_dir)
    return silver.build_silver(bronze, rules, QUERY_SETTINGS)


def _stored_dimension(
    spark: SparkSession, sf_dir: str, dimension: gold.Dimension
) -> DataFrame:
    warehouse = Warehouse.temporary(spark, [dimension.table])
    gold.load_dimension(warehouse, dimension, read_silver(spark, sf_dir))
    return warehouse.read_data(dimension.table)


def _published_view(spark: SparkSession, sf_dir: str, view_name: str) -> DataFrame:
    warehouse = gold.build_temporary_star(read_silver(spark, sf_dir))
    views.publish_views(warehouse)
    return warehouse.read_view(view_name)


def silver_prepare_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid bronze rows with amounts in USD and parsed areas and dates."""
    return silver.prepare_listings(read_bronze(spark, sf_dir), QUERY_SETTINGS).select(
        "id",
        "url",
        "tipo_operacion",
        "precio_usd",
        "expensas_usd",
        "m2_totales",
        "m2_cubiertos",
        "fecha_publicacion",
    )


def silver_standardize_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standardized rooms, age, parking and condition for each bronze row."""
    condition_labels = read_condition_labels(spark, sf_dir)
    standardized = silver.standardize_attributes(
        read_bronze(spark, sf_dir), condition_labels
    )
    return standardized.select(
        "id", "url", "ambientes", "antiguedad", "cochera", "estado"
    )


def silver_classify_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the district, region and row count for each distinct ``zona`` value."""
    zone_counts = (
        read_bronze(spark, sf_dir).groupBy("zona").agg(F.count("*").alias("row_count"))
    )
    classified = silver.classify_zones(zone_counts, read_zone_rules(spark, sf_dir))
    return classified.select("zona", "partido", "region", "row_count")


def silver_outlier_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact price and area percentiles used to filter outliers in the silver load."""
    prepared = silver.prepare_listings(read_bronze(spark, sf_dir), QUERY_SETTINGS)
    return silver.bounds_report(silver.outlier_bounds(prepared, QUERY_SETTINGS))


def silver_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the silver table from the bronze extract and return it."""
    warehouse = Warehouse.temporary(spark, [SILVER])
    rules = read_rules(spark, sf_dir)
    silver.load_silver(warehouse, read_bronze(spark, sf_dir), rules, QUERY_SETTINGS)
    return warehouse.read_data(SILVER)


def silver_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert cleaned bronze rows into the silver extract and return each row with its ``action``."""
    warehouse = Warehouse.temporary(spark, [SILVER])
    warehouse.overwrite(SILVER, read_silver(spark, sf_dir))
    result = incremental.merge_into_silver(warehouse, _cleaned_crawl(spark, sf_dir))
    return warehouse.read(SILVER).select(
        *SILVER.data_columns, result.action().alias("action")
    )


def gold_dim_zona(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the zone dimension."""
    return _stored_dimension(spark, sf_dir, gold.ZONE)


def gold_dim_tiempo(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the calendar dimension."""
    return _stored_dimension(spark, sf_dir, gold.CALENDAR)


def gold_dim_tipo_operacion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the operation dimension."""
    return _stored_dimension(spark, sf_dir, gold.OPERATION)


def gold_dim_caracteristicas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the features dimension (condition and parking)."""
    return _stored_dimension(spark, sf_dir, gold.FEATURES)


def gold_load_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the star schema and return the fact table."""
    return gold.build_temporary_star(read_silver(spark, sf_dir)).read_data(FACT)


def gold_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the star schema from silver, upsert cleaned bronze rows and return the fact table."""
    warehouse = gold.build_temporary_star(read_silver(spark, sf_dir))
    incremental.merge_into_star(warehouse, materialize(_cleaned_crawl(spark, sf_dir)))
    return warehouse.read_data(FACT)


def view_listings_analytics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the published view that joins the fact table to its dimensions."""
    return _published_view(spark, sf_dir, views.LISTINGS_VIEW)


def view_market_by_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the published view of listing counts and price statistics by district and operation."""
    return _published_view(spark, sf_dir, views.MARKET_VIEW)


def view_gross_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the published view of gross rental yields per district."""
    return _published_view(spark, sf_dir, views.YIELD_VIEW)


def crawl_market_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the market view for the bronze extract without writing any tables."""
    return views.market_by_zone(materialize(_cleaned_crawl(spark, sf_dir).drop("url")))


def dashboard_kpi_slices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dashboard's four KPIs for every combination of its five filters."""
    return dashboard.kpi_slices(market_listings(read_silver(spark, sf_dir)))


def dashboard_filtered_kpis(
    spark: SparkSession,
    sf_dir: str,
    selection: dashboard.Selection = NORTHERN_SALES_WITH_PARKING,
) -> DataFrame:
    """Compute the four dashboard KPIs per district from the star schema, filtered by ``selection``."""
    warehouse = gold.build_temporary_star(read_silver(spark, sf_dir))
    listings = dashboard.selected_listings(warehouse, selection)
    return dashboard.market_kpis(listings, ["region", "partido"])


def warehouse_setup_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize a warehouse, load it from the bronze extract and return its table inventory."""
    warehouse = Warehouse.temporary(spark)
    refresh.initialize_warehouse(warehouse)
    warehouse.overwrite(BRONZE, read_bronze(spark, sf_dir))
    refresh.rebuild_tables(warehouse, read_rules(spark, sf_dir), QUERY_SETTINGS)
    return refresh.layer_inventory(warehouse)

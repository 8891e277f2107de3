"""Named queries that run the data quality checks on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from ochava.plans.gold import build_temporary_star
from ochava.quality import (
    deliveries,
    landing_audit,
    quarantine,
    reconciliation,
    rule_gaps,
)
from ochava.rules import CleaningRules
from ochava.settings import QUERY_SETTINGS
from ochava.sources.extracts import (
    read_bronze,
    read_landing_lines,
    read_rules,
    read_silver,
    read_zone_rules,
)
from ochava.sources.tables import QUARANTINE
from ochava.sources.warehouse import Warehouse


def landing_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift, malformed lines and duplicate content for each landing file."""
    return landing_audit.audit_files(read_landing_lines(spark, sf_dir))


def silver_reject_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a temporary quarantine table and return each row's ID, URL and rejection reason."""
    warehouse = Warehouse.temporary(spark, [QUARANTINE])
    bronze = read_bronze(spark, sf_dir)
    quarantine.load_quarantine(warehouse, bronze, CleaningRules(), QUERY_SETTINGS)
    return warehouse.read(QUARANTINE).select("id", "url", "reason")


def unmapped_values_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report raw values that match no cleaning rule."""
    return rule_gaps.unmapped_values(
        read_bronze(spark, sf_dir), read_rules(spark, sf_dir)
    )


def zone_rule_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which zone rules are used, unused or shadowed by an earlier rule."""
    return rule_gaps.rule_coverage(
        read_bronze(spark, sf_dir), read_zone_rules(spark, sf_dir)
    )


def delivery_quality_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report quality metrics per delivery, including malformed, late-arriving and re-sent rows."""
    return deliveries.quality_trend(read_bronze(spark, sf_dir))


def delivery_price_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure price distribution drift between consecutive deliveries."""
    return deliveries.price_drift(read_bronze(spark, sf_dir), QUERY_SETTINGS)


def layer_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts for bronze and the silver layer derived from it."""
    return reconciliation.layer_row_counts(read_bronze(spark, sf_dir), QUERY_SETTINGS)


def star_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a temporary star schema and report row counts, duplicate hashes and unresolved keys."""
    silver = read_silver(spark, sf_dir)
    return reconciliation.star_integrity(build_temporary_star(silver), silver)


def silver_refresh_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which listings a full refresh of silver from bronze would add, remove or reprice."""
    silver = read_silver(spark, sf_dir)
    bronze = read_bronze(spark, sf_dir)
    return reconciliation.refresh_diff(silver, bronze, QUERY_SETTINGS)

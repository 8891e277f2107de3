"""Read and write extracts, stored as one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ochava.functions.parsing import AMOUNT_TYPE
from ochava.rules import CleaningRules, ZoneRule
from ochava.sources.tables import BRONZE, SILVER, Table
from ochava.sources.warehouse import Warehouse

# Rules are compiled into expressions, so rule tables must stay small and manually curated.
MAX_RULES_SETTING = "spark.ochava.rules.maxRows"
DEFAULT_MAX_RULES = 5_000

_ZONE_RULES_EXTRACT = (
    "zone_rules",
    "match_order bigint, target_column string, zone_pattern string, zone_label string",
)
_SYNONYMS_EXTRACT = ("estado_synonyms", "spelling string, estado string")


def _extract_schema(table: Table) -> str:
    """Return the table schema with timestamps as ``timestamp_ntz``, the type used in extracts."""
    return table.schema.replace(" timestamp", " timestamp_ntz")


def read_extract(
    spark: SparkSession, base_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read an extract, inferring the schema from its files unless ``schema`` is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{base_dir}/{name}.parquet")


def read_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read raw listings with their lineage columns."""
    return read_extract(spark, base_dir, BRONZE.name, _extract_schema(BRONZE))


def stream_bronze(spark: SparkSession, base_dir: str, **options: str) -> DataFrame:
    """Read raw listings as a stream, passing ``options`` to the file source."""
    reader = spark.readStream.schema(_extract_schema(BRONZE)).options(**options)
    # A streaming source path cannot be a single file, but a glob matches files and directories.
    return reader.parquet(f"{base_dir}/{{{BRONZE.name}.parquet}}")


def read_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read cleaned listings."""
    return read_extract(spark, base_dir, SILVER.name, _extract_schema(SILVER))


def read_landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the numbered lines of the landing CSV files."""
    schema = (
        "file_name string, line_no bigint, arrived_at timestamp_ntz, line_text string"
    )
    return read_extract(spark, base_dir, "landing_lines", schema)


def read_fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read daily exchange rates in ARS per USD, including corrections."""
    schema = f"rate_date date, published_at timestamp_ntz, ars_per_usd {AMOUNT_TYPE}"
    return read_extract(spark, base_dir, "fx_rates", schema)


def _collect_rule_rows(
    spark: SparkSession, base_dir: str, name: str, schema: str
) -> list[Row]:
    limit = int(spark.conf.get(MAX_RULES_SETTING, str(DEFAULT_MAX_RULES)))
    rows = read_extract(spark, base_dir, name, schema).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"{name} holds more than {limit} rules; raise {MAX_RULES_SETTING}"
        )
    return rows


def read_zone_rules(spark: SparkSession, base_dir: str) -> tuple[ZoneRule, ...]:
    """Read the zone rules, sorted by match order."""
    return tuple(
        sorted(
            ZoneRule(*row)
            for row in _collect_rule_rows(spark, base_dir, *_ZONE_RULES_EXTRACT)
        )
    )


def read_condition_labels(spark: SparkSession, base_dir: str) -> dict[str, str]:
    """Read the mapping from synonym to property condition label."""
    return dict(_collect_rule_rows(spark, base_dir, *_SYNONYMS_EXTRACT))


def read_rules(spark: SparkSession, base_dir: str) -> CleaningRules:
    """Read the zone rules and property condition synonyms."""
    return CleaningRules(
        read_zone_rules(spark, base_dir), read_condition_labels(spark, base_dir)
    )


def write_extracts(warehouse: Warehouse, rules: CleaningRules, base_dir: str) -> None:
    """Write bronze, silver and the rules as extracts. Fail if an extract already exists."""
    for table in (BRONZE, SILVER):
        df = warehouse.read(table)
        timestamp_columns = [
            name for name, data_type in df.dtypes if data_type == "timestamp"
        ]
        ntz_casts = {
            name: F.col(name).cast("timestamp_ntz") for name in timestamp_columns
        }
        df.withColumns(ntz_casts).write.parquet(f"{base_dir}/{table.name}.parquet")
    rule_tables = {
        _ZONE_RULES_EXTRACT: rules.zones,
        _SYNONYMS_EXTRACT: rules.conditions.items(),
    }
    for (name, schema), entries in rule_tables.items():
        rules_df = warehouse.spark.createDataFrame(list(entries), schema)
        rules_df.coalesce(1).write.parquet(f"{base_dir}/{name}.parquet")

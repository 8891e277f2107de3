"""Cleaning rule coverage: unmapped values, and unused or shadowed rules."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.functions.attributes import bucket_rooms
from ochava.functions.money import is_known_currency
from ochava.functions.parsing import normalize_text, parse_date
from ochava.functions.zones import RULE_FIELDS, matches_any, matching_rules
from ochava.operators.reshape import stack_measures
from ochava.rules import OPERATIONS, UNSPECIFIED, CleaningRules, ZoneRule, rules_for


def unmapped_values(bronze: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the row count, distinct URL count and first ingestion time of each unmapped value."""
    is_unmapped = {
        "tipo_de_operacion": ~F.col("tipo_de_operacion").isin(*OPERATIONS),
        "moneda": ~is_known_currency(F.col("moneda")),
        "estado": ~F.lower("estado").isin(*rules.conditions),
        "ambientes": bucket_rooms(F.col("ambientes")) == UNSPECIFIED,
        "zona": ~matches_any("_zone", rules_for(rules.zones, "partido")),
        "fecha": F.isnull(parse_date(F.col("fecha"))),
    }
    unpivoted = stack_measures(
        bronze.withColumn("_zone", normalize_text(F.col("zona"))),
        ["url", "ingestion_timestamp"],
        {
            name: F.when(condition, F.col(name))
            for name, condition in is_unmapped.items()
        },
        name="column_name",
        value="raw_value",
    )
    return (
        unpivoted.where("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("url").alias("url_count"),
            F.min("ingestion_timestamp").alias("first_seen"),
        )
    )


def rule_coverage(bronze: DataFrame, zone_rules: Sequence[ZoneRule]) -> DataFrame:
    """Count matches, first matches and label conflicts for each zone rule.

    A conflict is a matched row for which an earlier rule assigns a different label to the same
    target column. Rules are evaluated per distinct zone value rather than per row.
    """
    rule = F.col("rule")
    candidate_rules = F.filter(
        "matches", lambda other: other.target_column == rule.target_column
    )
    applied_rule = F.array_min(candidate_rules)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    coverage = (
        bronze.groupBy(normalize_text(F.col("zona")).alias("zone"))
        .count()
        .withColumn("matches", matching_rules("zone", zone_rules))
        # A plain explode implies a filter, which Spark would push down to every bronze row.
        .withColumn("rule", F.explode_outer("matches"))
        .groupBy("rule.match_order")
        .agg(
            F.sum("count").alias("matched_rows"),
            count_rows_where(applied_rule.match_order == rule.match_order).alias(
                "won_rows"
            ),
            count_rows_where(applied_rule.zone_label != rule.zone_label).alias(
                "conflict_rows"
            ),
        )
    )
    rule_columns = ("match_order", "target_column", "zone_label")
    rule_data = {name: [getattr(r, name) for r in zone_rules] for name in rule_columns}
    rules_df = bronze.sparkSession.createDataFrame(pa.table(rule_data), RULE_FIELDS)
    return rules_df.join(coverage, "match_order", "left").fillna(0)

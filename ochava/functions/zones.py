"""Classification of free-text zones by district, region and city.

Rules compile to one ``CASE`` expression, so classifying needs no join and stops at the first match.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ochava.functions.literals import quote_sql_string
from ochava.rules import CAPITAL, UNKNOWN_ZONE, ZoneRule

RULE_FIELDS = "match_order bigint, target_column string, zone_label string"


def _pattern_predicate_sql(column: str, pattern: str) -> str:
    like_pattern = pattern.replace("\\", "\\\\").replace("_", "\\_")
    predicates = [f"`{column}` LIKE {quote_sql_string(like_pattern)}"]
    tokens = [token for token in pattern.split("%") if token]
    if len(tokens) > 1:
        # Multi-token patterns need a regex; a substring prefilter avoids it for most rows.
        predicates.insert(
            0, f"contains(`{column}`, {quote_sql_string(max(tokens, key=len))})"
        )
    return " AND ".join(predicates)


def _first_matching_label(column: str, rules: Sequence[ZoneRule]) -> Column:
    branches = " ".join(
        f"WHEN {_pattern_predicate_sql(column, rule.zone_pattern)} THEN {quote_sql_string(rule.zone_label)}"
        for rule in rules
    )
    return F.expr(f"CASE {branches} END" if rules else "NULL")


def matches_any(column: str, rules: Sequence[ZoneRule]) -> Column:
    """Check whether any rule matches the normalized zone text in ``column``."""
    return F.isnotnull(_first_matching_label(column, rules))


def classify_zone(column: str, rules: Sequence[ZoneRule]) -> Column:
    """Return the label of the first rule that matches the normalized zone text in ``column``."""
    return F.coalesce(_first_matching_label(column, rules), F.lit(UNKNOWN_ZONE))


def matching_rules(column: str, rules: Sequence[ZoneRule]) -> Column:
    """Return the ``RULE_FIELDS`` of all rules that match the normalized zone text in ``column``."""
    entries = ", ".join(
        f"CASE WHEN {_pattern_predicate_sql(column, pattern)}"
        f" THEN ({order}, {quote_sql_string(target)}, {quote_sql_string(label)}) END"
        for order, target, pattern, label in rules
    )
    return F.array_compact(
        F.expr(f"array({entries})").cast(f"array<struct<{RULE_FIELDS}>>")
    )


def region_to_city(region: Column) -> Column:
    """Map the capital to ``CABA`` and all other regions, including unknown ones, to ``GBA``."""
    return F.when(region == CAPITAL, "CABA").otherwise("GBA")

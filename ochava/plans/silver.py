"""Bronze to silver: validate, cast, standardize, trim outliers, classify zones and deduplicate.

Each stage adds or replaces columns and passes the rest through, so stages can be used
independently. Spark prunes any columns the caller does not use.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.functions.arithmetic import safe_ratio
from ochava.functions.attributes import (
    bucket_rooms,
    map_synonyms,
    parse_flag,
    range_or_sentinel,
)
from ochava.functions.money import fees_to_usd, is_known_currency, price_to_usd
from ochava.functions.parsing import (
    AMOUNT_TYPE,
    date_or_default,
    normalize_text,
    parse_date,
    parse_number,
)
from ochava.functions.zones import classify_zone
from ochava.operators.barriers import compile_apart, keep_where
from ochava.operators.quantiles import exact_quantiles
from ochava.operators.ranking import first_per_group
from ochava.operators.reshape import stack_measures, value_where
from ochava.rules import OPERATIONS, CleaningRules, ZoneRule, rules_for
from ochava.settings import LoadSettings
from ochava.sources.tables import SILVER
from ochava.sources.warehouse import Warehouse

LISTING_KEY = ("url", "precio_usd")
CLEANED_COLUMNS = [name for name in SILVER.data_columns if name != SILVER.identity]
# Lower and upper outlier bound columns for each measure, named after the default percentiles.
BOUND_COLUMNS = {
    "precio_usd": ("p05_precio", "p95_precio"),
    "m2_totales": ("p001_totales", "p999_totales"),
    "m2_cubiertos": ("p001_cubiertos", "p999_cubiertos"),
}


def passes_checks(checks: Mapping[str, Column]) -> Column:
    """Return whether a row passes all checks, treating null as a failure."""
    return F.coalesce(reduce(operator.and_, checks.values()), F.lit(False))


def validity_checks() -> dict[str, Column]:
    """Return the validation predicates for raw rows, keyed by failure reason."""
    return {
        "url": F.col("url").startswith("https"),
        "operation": F.col("tipo_de_operacion").isin(*OPERATIONS),
        "currency": is_known_currency(F.col("moneda")),
    }


def filter_valid_listings(bronze: DataFrame) -> DataFrame:
    """Return the raw rows that pass :func:`validity_checks`."""
    return bronze.where(reduce(operator.and_, validity_checks().values()))


def cast_listings(bronze: DataFrame, settings: LoadSettings) -> DataFrame:
    """Add typed columns for the operation, USD amounts, areas and publication date."""
    currency = F.col("moneda")
    exchange_rate = settings.ars_per_usd
    return bronze.withColumns(
        {
            "tipo_operacion": F.col("tipo_de_operacion"),
            "precio_usd": price_to_usd(F.col("precio"), currency, exchange_rate),
            "expensas_usd": fees_to_usd(F.col("expensas"), currency, exchange_rate),
            "m2_totales": parse_number(F.col("metros_cuadrados_totales"), AMOUNT_TYPE),
            "m2_cubiertos": parse_number(
                F.col("metros_cuadrados_cubiertos"), AMOUNT_TYPE
            ),
            "fecha_publicacion": date_or_default(F.col("fecha"), settings.run_date),
        }
    )


def prepare_listings(bronze: DataFrame, settings: LoadSettings) -> DataFrame:
    """Validate and cast raw rows without removing duplicates or outliers."""
    return cast_listings(filter_valid_listings(bronze), settings)


def priced_listings(bronze: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return prepared listings with a non-null price."""
    return keep_where(prepare_listings(bronze, settings), F.isnotnull("precio_usd"))


def dated_listings(bronze: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return prepared listings with a parseable source publication date."""
    return prepare_listings(bronze, settings).where(
        F.isnotnull(parse_date(F.col("fecha")))
    )


def standardize_attributes(
    rows: DataFrame, condition_labels: Mapping[str, str]
) -> DataFrame:
    """Standardize the raw rooms, age, parking and condition columns."""
    return rows.withColumns(
        {
            "ambientes": bucket_rooms(F.col("ambientes")),
            "antiguedad": range_or_sentinel(F.col("antiguedad")),
            "cochera": parse_flag(F.col("cochera")),
            "estado": map_synonyms(F.col("estado"), condition_labels),
        }
    )


def classify_zones(rows: DataFrame, zone_rules: Sequence[ZoneRule]) -> DataFrame:
    """Add ``partido`` and ``region``, each derived independently from the raw ``zona``."""
    labels = {
        target: classify_zone("_zone", rules_for(zone_rules, target))
        for target in ("partido", "region")
    }
    return (
        rows.withColumn("_zone", normalize_text(F.col("zona")))
        .withColumns(labels)
        .drop("_zone")
    )


def outlier_bounds(
    prepared: DataFrame,
    settings: LoadSettings,
    quantile_fn: Callable[..., DataFrame] = exact_quantiles,
) -> DataFrame:
    """Compute ``BOUND_COLUMNS`` in a single scan, returning one row per operation.

    Price bounds are computed per operation. Area bounds are global and use all listings with a
    positive total area, including those without a price.

    Args:
        quantile_fn: Quantile implementation; see ``ochava.operators.sketches`` for an approximation.
    """
    has_area = F.col("m2_totales") > 0
    is_price = F.col("measure") == "precio_usd"
    unpivoted = stack_measures(
        prepared,
        ["tipo_operacion"],
        {
            "precio_usd": F.col("precio_usd"),
            "m2_totales": F.when(has_area, F.col("m2_totales")),
            "m2_cubiertos": F.when(has_area, F.col("m2_cubiertos")),
        },
    ).withColumn("scope", F.when(is_price, F.col("tipo_operacion")))

    probabilities = {
        bound: probability
        for measure, bounds in BOUND_COLUMNS.items()
        for bound, probability in zip(
            bounds,
            settings.price_tails if measure == "precio_usd" else settings.area_tails,
        )
    }
    applicable_operations = F.when(is_price, F.array("scope")).otherwise(
        F.lit(list(OPERATIONS))
    )
    return (
        quantile_fn(unpivoted, "value", ["measure", "scope"], probabilities)
        .withColumn("tipo_operacion", F.explode(applicable_operations))
        .groupBy("tipo_operacion")
        .agg(
            *(
                value_where(bound, measure=measure).alias(bound)
                for measure, bounds in BOUND_COLUMNS.items()
                for bound in bounds
            )
        )
        .where(F.isnotnull("p05_precio"))
    )


def bounds_report(bounds: DataFrame) -> DataFrame:
    """Cast the bounds to doubles for display. Outlier filtering uses the exact decimals."""
    bound_columns = [bound for pair in BOUND_COLUMNS.values() for bound in pair]
    return bounds.select(
        "tipo_operacion", *(F.col(name).cast("double") for name in bound_columns)
    )


def with_bounds(rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Broadcast join the bounds on operation. ``bounds`` has at most two rows, one per operation.

    Lower bounds are rounded up and upper bounds down to two decimals, which accepts the same
    values and makes comparisons cheaper.
    """
    rounded_bounds = {
        name: round_fn(name, 2).cast(AMOUNT_TYPE)
        for pair in BOUND_COLUMNS.values()
        for name, round_fn in zip(pair, (F.ceil, F.floor))
    }
    return rows.join(
        F.broadcast(bounds.withColumns(rounded_bounds)), "tipo_operacion", "left"
    )


def outlier_checks() -> dict[str, Column]:
    """Return the predicates a typed row joined to its bounds must pass, keyed by failure reason."""
    within_bounds = {
        name: F.col(name).between(F.col(lower), F.col(upper))
        for name, (lower, upper) in BOUND_COLUMNS.items()
    }
    return {
        "no_price": F.isnotnull("precio_usd"),
        "price_outlier": within_bounds["precio_usd"],
        "no_area": F.isnotnull("m2_totales"),
        "total_area_outlier": within_bounds["m2_totales"],
        "covered_area_outlier": F.isnull("m2_cubiertos")
        | within_bounds["m2_cubiertos"],
    }


def trimmed_listings(
    bronze: DataFrame, settings: LoadSettings, bounds: DataFrame | None = None
) -> DataFrame:
    """Return prepared listings within ``bounds``, computed by :func:`outlier_bounds` if omitted."""
    prepared = prepare_listings(bronze, settings)
    if bounds is None:
        bounds = outlier_bounds(prepared, settings)
    return (
        with_bounds(prepared, bounds)
        .where(passes_checks(outlier_checks()))
        .select(*prepared.columns)
    )


def deduplicate(trimmed: DataFrame, rules: CleaningRules) -> DataFrame:
    """Standardize attributes, classify zones and keep the latest row per ``LISTING_KEY``.

    Ties are broken by column values, so the result is deterministic regardless of input order.
    """
    listings = (
        standardize_attributes(trimmed, rules.conditions)
        .transform(compile_apart, "zona")
        .transform(classify_zones, rules.zones)
    )
    excluded_columns = (*LISTING_KEY, "fecha_publicacion", "precio_por_m2")
    tie_breakers = [
        "id",
        *(name for name in CLEANED_COLUMNS if name not in excluded_columns),
    ]
    latest_first = [F.desc("fecha_publicacion"), *map(F.asc_nulls_last, tie_breakers)]
    return first_per_group(listings, LISTING_KEY, latest_first)


def build_silver(
    bronze: DataFrame, rules: CleaningRules, settings: LoadSettings
) -> DataFrame:
    """Clean ``bronze`` and return ``CLEANED_COLUMNS``, with one row per URL and USD price."""
    return (
        deduplicate(trimmed_listings(bronze, settings), rules)
        .withColumn(
            "precio_por_m2", safe_ratio(F.col("precio_usd"), F.col("m2_totales"))
        )
        .select(*CLEANED_COLUMNS)
    )


def load_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    rules: CleaningRules,
    settings: LoadSettings,
) -> None:
    """Overwrite the silver table with the cleaned ``bronze`` rows."""
    warehouse.overwrite(SILVER, build_silver(bronze, rules, settings))

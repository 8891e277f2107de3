"""Data profiling reports that inform the cleaning rules for raw listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.exploration.stages import filter_priced_listings, parse_listings
from ochava.functions.arithmetic import percent_of
from ochava.functions.parsing import parse_finite_float
from ochava.operators import profiling
from ochava.operators.reshape import stack_measures

# Short aliases for long bronze column names in the null report.
_COLUMN_ALIASES = {
    "tipo_de_operacion": "tipo_operacion",
    "metros_cuadrados_totales": "m2_totales",
    "metros_cuadrados_cubiertos": "m2_cubiertos",
    "_rescued_data": "rescued_data",
}
# Recommendations for columns that are mostly null, partly null or have no nulls.
_MOSTLY_NULL_RECOMMENDATION = "Descartar o Imputar en Silver (>50% null)"
_PARTLY_NULL_RECOMMENDATION = "Imputar o Filtrar"
_CLEAN_RECOMMENDATION = "Limpia / Clave"
# Decimal places used for each categorical column's percentages.
_CATEGORY_DECIMAL_PLACES = {"tipo_de_operacion": 4, "moneda": 4, "estado": 2}

_PRICE_PERCENTILES = {
    "p05": 0.05,
    "p10": 0.1,
    "p25": 0.25,
    "mediana": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
}
_AREA_PERCENTILES = {"p001": 0.001, "mediana": 0.5, "p999": 0.999}
_AREA_COLUMNS = {
    "metros_cuadrados_totales": "m2_totales",
    "metros_cuadrados_cubiertos": "m2_cubiertos",
}


def recommend_null_handling(bronze_df: DataFrame) -> DataFrame:
    """Profile nulls per column, highest first, with a recommendation based on the rounded rate."""
    null_pct = F.col("pct_nulls")
    recommendation = (
        F.when(null_pct > 50, _MOSTLY_NULL_RECOMMENDATION)
        .when(null_pct > 0, _PARTLY_NULL_RECOMMENDATION)
        .otherwise(_CLEAN_RECOMMENDATION)
    )
    return (
        profiling.null_profile(bronze_df.withColumnsRenamed(_COLUMN_ALIASES))
        .withColumn("action_flag", recommendation)
        .orderBy(null_pct.desc(), "column_name")
    )


def compute_category_distribution(bronze_df: DataFrame) -> DataFrame:
    """Compute the frequency of each raw operation type, currency and condition value."""
    category_cols = {name: F.col(name) for name in _CATEGORY_DECIMAL_PLACES}
    unpivoted_df = stack_measures(
        bronze_df, [], category_cols, name="column_name", value="raw_value"
    )
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("total")
    )
    pct_exprs = (
        F.when(
            F.col("column_name") == name,
            percent_of(F.col("total"), F.col("all_rows"), scale),
        )
        for name, scale in _CATEGORY_DECIMAL_PLACES.items()
    )
    return (
        counts_df.withColumn("all_rows", bronze_df.agg(F.count("*")).scalar())
        .select(*counts_df.columns, F.coalesce(*pct_exprs).alias("pct"))
        .orderBy("column_name", F.desc("total"), "raw_value")
    )


def compute_rooms_distribution(bronze_df: DataFrame) -> DataFrame:
    """Compute the frequency of each raw room count, alongside its parsed numeric value."""
    return (
        profiling.value_distribution(bronze_df, "ambientes")
        .select(
            "raw_value",
            parse_finite_float(F.col("raw_value")).alias("ambientes"),
            F.col("total").alias("total_ambiente"),
            F.col("pct").alias("pct_ambiente"),
        )
        .orderBy(F.desc("total_ambiente"), "raw_value")
    )


def find_frequent_zones(bronze_df: DataFrame, min_pct: float = 0.5) -> DataFrame:
    """Return the raw zone values that account for at least ``min_pct`` percent of all rows."""
    return profiling.frequent_values(bronze_df, "zona", min_pct).toDF(
        "zona", "total_zona", "pct_zona"
    )


def summarize_prices(bronze_df: DataFrame) -> DataFrame:
    """Summarize prices by currency and operation type, before conversion and outlier trimming."""
    group_cols = ["moneda", "tipo_de_operacion"]
    priced_df = filter_priced_listings(parse_listings(bronze_df))
    stat_cols = (
        f"precio_{name}" for name in ("min", "max", "promedio", *_PRICE_PERCENTILES)
    )
    summary_df = profiling.grouped_summary(
        priced_df, "precio", group_cols, _PRICE_PERCENTILES
    )
    return summary_df.toDF(*group_cols, "cantidad", *stat_cols).orderBy(*group_cols)


def summarize_areas(listings_df: DataFrame) -> DataFrame:
    """Summarize each area column's positive values, always returning one row per column."""
    positive_areas = {
        label: F.when(F.col(name) > 0, F.col(name))
        for label, name in _AREA_COLUMNS.items()
    }
    areas_df = stack_measures(listings_df, [], positive_areas, name="columna")
    summary_df = profiling.grouped_summary(
        areas_df, "value", ["columna"], _AREA_PERCENTILES
    )
    labels_df = listings_df.sparkSession.tvf.explode(F.lit(list(_AREA_COLUMNS))).toDF(
        "columna"
    )
    return (
        labels_df.join(summary_df, "columna", "left")
        .fillna({"count": 0})
        .toDF(
            "columna",
            "cantidad_no_nulos",
            "minimo",
            "maximo",
            "promedio",
            *_AREA_PERCENTILES,
        )
    )

"""Dashboard KPIs: listing count, mean price, mean price per m2 and mean area."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.functions.arithmetic import quotient
from ochava.functions.keys import date_key
from ochava.plans.views import denormalize_star
from ochava.sources.tables import FACT
from ochava.sources.warehouse import Warehouse

FILTER_COLUMNS = ("region", "tipo_operacion", "estado", "cochera", "ambientes")

_MEAN_COLUMNS = {
    "precio_promedio_usd": "precio_usd",
    "precio_m2_promedio_usd": "precio_por_m2",
    "m2_promedio": "m2_totales",
}


@dataclass(frozen=True)
class Selection:
    """The state of the dashboard's filters. ``None`` selects everything; dates are inclusive."""

    regions: Sequence[str] | None = None
    operations: Sequence[str] | None = None
    conditions: Sequence[str] | None = None
    rooms: Sequence[str] | None = None
    parking: bool | None = None
    first_day: date | None = None
    last_day: date | None = None


def _aggregate_totals(listings: DataFrame, by: Sequence[str]) -> DataFrame:
    return listings.groupBy(*by).agg(
        F.count("*").alias("total_publicaciones"),
        *(F.sum(name).alias(f"sum_{name}") for name in _MEAN_COLUMNS.values()),
        *(F.count(name).alias(f"count_{name}") for name in _MEAN_COLUMNS.values()),
    )


def _kpis_from_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    means = (
        quotient(F.col(f"sum_{name}"), F.col(f"count_{name}")).alias(mean_col)
        for mean_col, name in _MEAN_COLUMNS.items()
    )
    return totals.select(*by, "total_publicaciones", *means)


def market_kpis(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the KPIs per group, or across all listings if ``by`` is empty."""
    return _kpis_from_totals(_aggregate_totals(listings, by), by)


def kpi_slices(
    listings: DataFrame, filter_cols: Sequence[str] = FILTER_COLUMNS
) -> DataFrame:
    """Compute the KPIs for every combination of filter values; null represents all values.

    The cube runs on totals pre-aggregated at the finest grain, which avoids replicating each
    listing per grouping set.
    """
    base_totals = _aggregate_totals(listings, filter_cols)
    sums = (
        F.sum(name).alias(name)
        for name in base_totals.columns
        if name not in filter_cols
    )
    return _kpis_from_totals(base_totals.cube(*filter_cols).agg(*sums), filter_cols)


def selected_listings(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return the rows of the listings view that match the selected filters.

    Date filters apply to the fact table's clustering key, so the scan skips out-of-range dates.
    """
    fact = warehouse.read(FACT)
    if selection.first_day is not None:
        fact = fact.where(F.col("fecha_id") >= date_key(F.lit(selection.first_day)))
    if selection.last_day is not None:
        fact = fact.where(F.col("fecha_id") <= date_key(F.lit(selection.last_day)))

    listings = denormalize_star(warehouse, fact)
    filter_values = {
        "region": selection.regions,
        "tipo_operacion": selection.operations,
        "estado": selection.conditions,
        "ambientes": selection.rooms,
        "cochera": None if selection.parking is None else [selection.parking],
    }
    for name, values in filter_values.items():
        if values is not None:
            listings = listings.where(F.col(name).isin(*values))
    return listings

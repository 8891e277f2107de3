"""Silver to gold: build a star schema with four dimensions and one fact table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ochava.functions.keys import date_key, month_label, row_hash
from ochava.functions.zones import region_to_city
from ochava.operators.lookup import broadcast_if_small
from ochava.rules import UNSPECIFIED
from ochava.sources.scratch import materialized
from ochava.sources.tables import (
    DIM_CALENDAR,
    DIM_FEATURES,
    DIM_OPERATION,
    DIM_ZONE,
    FACT,
    STAR_TABLES,
    Table,
)
from ochava.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table and how its members are derived from silver.

    Attributes:
        natural_key: Columns that identify a member, in the sort order used to assign surrogate keys.
            Listings with a null in the first column produce no member.
        attributes: Returns the columns derived from the natural key. If these do not include
            ``key``, it is generated as a sequence.
    """

    table: Table
    key: str
    natural_key: tuple[str, ...]
    attributes: Callable[[], dict[str, Column]] = dict


def _zone_attributes() -> dict[str, Column]:
    return {"ciudad": region_to_city(F.col("region"))}


def _calendar_attributes() -> dict[str, Column]:
    date_col = F.col("fecha")
    return {
        "fecha_id": date_key(date_col),
        "anio": F.year(date_col),
        "mes": F.month(date_col),
        "nombre_mes": F.date_format(date_col, "MMMM"),
        "anio_mes": month_label(date_col),
        "trimestre": F.quarter(date_col),
        "dia_semana": F.date_format(date_col, "EEEE"),
        "es_fin_de_semana": F.weekday(date_col) >= 5,
    }


ZONE = Dimension(DIM_ZONE, "zona_id", ("partido", "region"), _zone_attributes)
OPERATION = Dimension(DIM_OPERATION, "tipo_operacion_id", ("tipo_operacion",))
CALENDAR = Dimension(DIM_CALENDAR, "fecha_id", ("fecha",), _calendar_attributes)
FEATURES = Dimension(DIM_FEATURES, "caracteristicas_id", ("estado", "cochera"))
DIMENSIONS = (ZONE, OPERATION, CALENDAR, FEATURES)


def fill_features(silver: DataFrame) -> DataFrame:
    """Fill null conditions with ``UNSPECIFIED`` and null parking flags with false."""
    return silver.fillna({"estado": UNSPECIFIED, "cochera": False})


def _with_natural_keys(silver: DataFrame) -> DataFrame:
    return fill_features(silver).withColumnRenamed("fecha_publicacion", "fecha")


def extract_distinct_members(
    silver: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return the distinct natural keys of ``dimensions`` in one scan, one populated key per row."""
    natural_keys = [list(dimension.natural_key) for dimension in dimensions]
    grouped = _with_natural_keys(silver).groupingSets(
        natural_keys, *chain.from_iterable(natural_keys)
    )
    return grouped.count().drop("count")


def build_new_members(
    dimension: Dimension, distinct_members: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build rows for the members not in ``existing``, continuing from its maximum surrogate key.

    ``distinct_members`` comes from :func:`extract_distinct_members`. The unpartitioned window is
    safe because the cleaning rules allow at most a few hundred distinct members.
    """
    natural_key = list(dimension.natural_key)
    members = distinct_members.where(F.isnotnull(natural_key[0])).select(*natural_key)
    max_key = F.lit(0)
    if existing is not None:
        members = members.join(existing, natural_key, "left_anti")
        max_key = existing.agg(F.coalesce(F.max(dimension.key), max_key)).scalar()
    surrogate_key = max_key + F.row_number().over(Window.orderBy(*natural_key)).cast(
        "bigint"
    )
    return members.withColumns({dimension.key: surrogate_key, **dimension.attributes()})


def build_fact(
    silver: DataFrame, dimension_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Build one fact row per listing, looking up its dimension keys. Unmatched keys are null."""
    fact = _with_natural_keys(silver)
    for dimension in DIMENSIONS:
        key_lookup = dimension_dfs[dimension.table].select(
            dimension.key, *dimension.natural_key
        )
        fact = fact.join(
            broadcast_if_small(key_lookup), list(dimension.natural_key), "left"
        )
    hashed = fact.withColumn("row_hash", row_hash(F.col("url"), F.col("precio_usd")))
    return hashed.select(*FACT.data_columns)


def load_dimension(
    warehouse: Warehouse, dimension: Dimension, silver: DataFrame
) -> None:
    """Rebuild one dimension. Its keys may change, so the fact table must be rebuilt afterwards."""
    warehouse.overwrite(
        dimension.table,
        build_new_members(dimension, extract_distinct_members(silver, [dimension])),
    )


def load_star(warehouse: Warehouse, silver: DataFrame) -> None:
    """Rebuild the dimensions in parallel, then build the fact table from their staged keys.

    Silver is scanned three times: for dimension members, fact sort ranges and fact rows. A single
    rename commits all five tables atomically, so an interrupted job never leaves a partial update.
    """
    with materialized(extract_distinct_members(silver)) as distinct_members:
        staged_dimensions = warehouse.stage_all(
            {d.table: build_new_members(d, distinct_members) for d in DIMENSIONS}
        )
    dimension_dfs = {
        staged.table: warehouse.read_staged(staged) for staged in staged_dimensions
    }
    warehouse.commit(
        *staged_dimensions, warehouse.stage(FACT, build_fact(silver, dimension_dfs))
    )


def build_temporary_star(silver: DataFrame) -> Warehouse:
    """Return a temporary warehouse containing the star schema built from ``silver``."""
    warehouse = Warehouse.temporary(silver.sparkSession, STAR_TABLES)
    load_star(warehouse, silver)
    return warehouse

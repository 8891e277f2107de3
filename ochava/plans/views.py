"""Semantic layer: three views over the star schema, stored in the catalog for any SQL client.

Dimension joins need no hints because Spark broadcasts dimensions automatically based on file size.
"""

from pyspark.sql import DataFrame

from ochava.functions.parsing import AMOUNT_TYPE
from ochava.operators.quantiles import value_bin_sql
from ochava.rules import RENT, SALE
from ochava.sources.tables import FACT, STAR_TABLES
from ochava.sources.warehouse import Warehouse

LISTINGS_VIEW = "v_propiedades_analytics"
MARKET_VIEW = "v_mercado_por_zona"
YIELD_VIEW = "v_ratio_rentabilidad_zona"

_LISTINGS_SQL = """
SELECT row_hash, fecha, anio, mes, nombre_mes, anio_mes, trimestre,
       partido, region, ciudad, provincia, tipo_operacion, estado, cochera,
       precio_usd, expensas_usd, precio_por_m2, m2_totales, m2_cubiertos, ambientes, url
FROM {fact_propiedades}
JOIN {dim_zona} USING (zona_id)
JOIN {dim_tiempo} USING (fecha_id)
JOIN {dim_tipo_operacion} USING (tipo_operacion_id)
JOIN {dim_caracteristicas} USING (caracteristicas_id)
"""


def _market_mean_sql(column: str) -> str:
    """Build SQL for a market's mean to two decimals. Integer division avoids double rounding."""
    total = f"sum(sum({column})) OVER market"
    count = f"sum(count({column})) OVER market"
    cents = f"(200 * abs({total}) + {count}) div nullif(2 * {count}, 0)"
    return f"if({total} < 0, -1, 1) * ({cents}) / 100"


# Persistent views must be SQL, so this reimplements the median from ochava.operators.quantiles:
# find the price bins around the median rank, then shuffle and sort only the prices in those bins.
# The broadcast side has at most three bins per zone and operation.
_MARKET = f"""
WITH binned AS (
    SELECT *, {value_bin_sql("precio_usd")} AS bin FROM {{listings}}
), bins AS (
    SELECT region, partido, tipo_operacion, bin, count(precio_usd) AS in_bin,
           sum(count(precio_usd)) OVER ascending - count(precio_usd) AS below_bin,
           sum(count(precio_usd)) OVER market AS priced,
           sum(count(*)) OVER market AS total,
           {_market_mean_sql("precio_usd")} AS mean_price,
           {_market_mean_sql("precio_por_m2")} AS mean_unit_price,
           {_market_mean_sql("m2_totales")} AS mean_area
    FROM binned
    GROUP BY region, partido, tipo_operacion, bin
    WINDOW market AS (PARTITION BY region, partido, tipo_operacion),
           ascending AS (PARTITION BY region, partido, tipo_operacion ORDER BY bin)
), middle AS (
    SELECT * FROM bins WHERE priced BETWEEN 2 * below_bin AND 2 * (below_bin + in_bin)
), prices AS (
    SELECT /*+ BROADCAST(middle) */ region, partido, tipo_operacion, bin, below_bin, priced, total,
           mean_price, mean_unit_price, mean_area, precio_usd, count(precio_usd) AS copies
    FROM binned JOIN middle USING (region, partido, tipo_operacion, bin)
    GROUP BY ALL
), central AS (
    SELECT *, below_bin + sum(copies) OVER (PARTITION BY region, partido, tipo_operacion, bin
                                            ORDER BY precio_usd) AS through
    FROM prices
)
SELECT region, partido, tipo_operacion,
       max(total) AS total_publicaciones,
       max(mean_price) AS precio_promedio_usd,
       double(round(avg(precio_usd), 2)) AS precio_mediana_usd,
       max(mean_unit_price) AS precio_m2_promedio_usd,
       max(mean_area) AS m2_promedio
FROM central
WHERE priced BETWEEN 2 * (through - copies) AND 2 * through
GROUP BY region, partido, tipo_operacion
"""

_YIELD_SQL = f"""
SELECT region, partido, sale AS precio_venta_mediana, rent AS alquiler_mensual_mediana,
       double(round(try_divide(1200 * CAST(rent AS {AMOUNT_TYPE}), CAST(sale AS {AMOUNT_TYPE})), 2))
           AS yield_bruto_anual_pct
FROM (SELECT region, partido, tipo_operacion, precio_mediana_usd FROM ({_MARKET}))
PIVOT (max(precio_mediana_usd) FOR tipo_operacion IN ('{SALE}' AS sale, '{RENT}' AS rent))
WHERE sale IS NOT NULL AND rent IS NOT NULL
"""


def denormalize_star(warehouse: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Join ``fact`` (the stored fact table by default) to the stored dimensions."""
    tables = {table.name: warehouse.read(table) for table in STAR_TABLES}
    if fact is not None:
        tables[FACT.name] = fact
    return warehouse.spark.sql(_LISTINGS_SQL, **tables)


def market_by_zone(listings: DataFrame) -> DataFrame:
    """Compute the market view's listing counts and price statistics per district and operation."""
    return listings.sparkSession.sql(_MARKET, listings=listings)


def gross_yield(listings: DataFrame) -> DataFrame:
    """Compute gross yield per district: annualized median rent as a percent of median sale price."""
    return listings.sparkSession.sql(_YIELD_SQL, listings=listings)


def publish_views(warehouse: Warehouse) -> None:
    """Create the three views. They reference tables by name, so they reflect subsequent loads."""
    warehouse.publish_view(
        LISTINGS_VIEW,
        "Every fact row whose four keys resolve, with the attributes of its dimensions",
        _LISTINGS_SQL.format(
            **{table.name: warehouse.name_of(table) for table in STAR_TABLES}
        ),
    )
    warehouse.publish_view(
        MARKET_VIEW,
        "Supply and typical prices per district and operation",
        _MARKET.format(listings=warehouse.view_name(LISTINGS_VIEW)),
    )
    warehouse.publish_view(
        YIELD_VIEW,
        "Gross yearly rental yield of the districts that have both sales and rentals",
        _YIELD_SQL.format(listings=warehouse.view_name(LISTINGS_VIEW)),
    )

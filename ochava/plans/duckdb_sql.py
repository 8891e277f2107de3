"""DuckDB SQL equivalents of the warehouse jobs."""

from ochava.functions.duckdb_sql import (
    calendar_date,
    number,
    percentile,
    rounded_quotient,
)

IN_PESOS_SQL = "regexp_matches(lower(moneda), 'pesos|ars')"
KNOWN_CURRENCY_SQL = "regexp_matches(lower(moneda), 'dolares|us|pesos|ars')"
ROOM_LABEL_SQL = f"""
CASE WHEN {number("ambientes")} BETWEEN 10 AND 20 THEN '10+'
     WHEN {number("ambientes")} BETWEEN 1 AND 10 THEN round({number("ambientes")})::INT::VARCHAR
     ELSE 'No Especificado' END
"""

_ATTRIBUTES_SQL = rf"""
{ROOM_LABEL_SQL} AS ambientes,
CASE WHEN NOT regexp_matches(antiguedad, '[.eE]') AND {number("antiguedad")} BETWEEN 0 AND 150
     THEN {number("antiguedad")}::INT ELSE 999 END AS antiguedad,
coalesce(cochera IN ('tiene', '1') OR lower(cochera) = 'true', false) AS cochera,
coalesce((SELECT s.estado FROM estado_synonyms s WHERE s.spelling = lower(raw.estado)),
         'No Especificado') AS estado
"""


def _to_usd_sql(amount: str) -> str:
    return f"""CASE WHEN {amount} > 0 AND {IN_PESOS_SQL} THEN {rounded_quotient(amount, "1520")}
                    WHEN {amount} > 0 THEN TRY_CAST({amount} AS DECIMAL(15, 2)) END"""


TYPED_ROWS_SQL = f"""
SELECT *, tipo_de_operacion AS tipo_operacion,
       {_to_usd_sql("amount")} AS precio_usd,
       coalesce({_to_usd_sql("fees")}, 0) AS expensas_usd,
       TRY_CAST({number("metros_cuadrados_totales")} AS DECIMAL(15, 2)) AS m2_totales,
       TRY_CAST({number("metros_cuadrados_cubiertos")} AS DECIMAL(15, 2)) AS m2_cubiertos,
       coalesce(stated_date, DATE '2026-07-01') AS fecha_publicacion,
       coalesce(starts_with(url, 'https') AND tipo_de_operacion IN ('venta', 'alquiler')
                AND {KNOWN_CURRENCY_SQL}, false) AS is_valid
FROM (SELECT *, {number("precio")} AS amount, {number("expensas")} AS fees,
             {calendar_date("fecha")} AS stated_date
      FROM properties_bronze)
"""

VALID_ROWS_SQL = f"SELECT * FROM ({TYPED_ROWS_SQL}) WHERE is_valid"

PREPARED_LISTINGS_SQL = f"""
SELECT id, url, tipo_operacion, precio_usd, expensas_usd, m2_totales, m2_cubiertos,
       fecha_publicacion
FROM ({VALID_ROWS_SQL})
"""

STANDARD_ATTRIBUTES_SQL = (
    f"SELECT id, url, {_ATTRIBUTES_SQL} FROM properties_bronze raw"
)

ZONE_MATCHES_SQL = r"""
SELECT * FROM (SELECT zona, count(*) AS row_count FROM properties_bronze GROUP BY zona)
LEFT JOIN zone_rules ON lower(trim(zona, ' '))
    LIKE replace(replace(zone_pattern, '\', '\\'), '_', '\_') ESCAPE '\'
"""

ZONE_LABELS_SQL = f"""
SELECT zona,
       coalesce(arg_min(zone_label, match_order) FILTER (target_column = 'partido'),
                'no especifica') AS partido,
       coalesce(arg_min(zone_label, match_order) FILTER (target_column = 'region'),
                'no especifica') AS region,
       row_count
FROM ({ZONE_MATCHES_SQL}) GROUP BY zona, row_count
"""

# Join clause that adds partido and region to any relation with a zona column.
ZONE_JOIN_SQL = f"""
JOIN (SELECT zona AS zone_text, partido, region FROM ({ZONE_LABELS_SQL}))
    ON zona IS NOT DISTINCT FROM zone_text
"""

_EXACT_BOUNDS_SQL = f"""
WITH valid AS ({VALID_ROWS_SQL})
SELECT * FROM (
    SELECT tipo_operacion, {percentile("precio_usd", 0.05)} AS p05_precio,
           {percentile("precio_usd", 0.95)} AS p95_precio
    FROM valid WHERE precio_usd IS NOT NULL GROUP BY tipo_operacion
), (
    SELECT {percentile("m2_totales", 0.001)} AS p001_totales,
           {percentile("m2_totales", 0.999)} AS p999_totales,
           {percentile("m2_cubiertos", 0.001)} AS p001_cubiertos,
           {percentile("m2_cubiertos", 0.999)} AS p999_cubiertos
    FROM valid WHERE m2_totales > 0
)
"""

OUTLIER_BOUNDS_SQL = (
    f"SELECT tipo_operacion, COLUMNS('^p[0-9]')::DOUBLE FROM ({_EXACT_BOUNDS_SQL})"
)

CHECKED_ROWS_SQL = f"""
SELECT *, CASE
    WHEN starts_with(url, 'https') IS NOT TRUE THEN 'url'
    WHEN (tipo_de_operacion IN ('venta', 'alquiler')) IS NOT TRUE THEN 'operation'
    WHEN NOT is_valid THEN 'currency'
    WHEN precio_usd IS NULL THEN 'no_price'
    WHEN precio_usd NOT BETWEEN p05_precio AND p95_precio THEN 'price_outlier'
    WHEN m2_totales IS NULL THEN 'no_area'
    WHEN (m2_totales BETWEEN p001_totales AND p999_totales) IS NOT TRUE THEN 'total_area_outlier'
    WHEN (m2_cubiertos IS NULL OR m2_cubiertos BETWEEN p001_cubiertos AND p999_cubiertos)
        IS NOT TRUE THEN 'covered_area_outlier'
    END AS failure
FROM ({TYPED_ROWS_SQL}) LEFT JOIN ({_EXACT_BOUNDS_SQL}) USING (tipo_operacion)
"""

# Excludes propiedad_id, a surrogate key whose values only need to be unique.
CLEANED_LISTINGS_SQL = f"""
SELECT partido, region, tipo_operacion, precio_usd, expensas_usd, ambientes, m2_totales,
       m2_cubiertos, antiguedad, cochera, estado, url, fecha_publicacion,
       {rounded_quotient("precio_usd", "m2_totales")} AS precio_por_m2
FROM (SELECT * REPLACE ({_ATTRIBUTES_SQL}) FROM ({CHECKED_ROWS_SQL}) raw WHERE failure IS NULL)
{ZONE_JOIN_SQL}
QUALIFY row_number() OVER (
    PARTITION BY url, precio_usd
    ORDER BY fecha_publicacion DESC, id, partido, region, tipo_operacion, expensas_usd, ambientes,
             m2_totales, m2_cubiertos, antiguedad, cochera, estado) = 1
"""

_STORED_LISTINGS_SQL = """
SELECT * EXCLUDE (propiedad_id, _source_table, _processing_timestamp) FROM propiedades
"""

MERGED_LISTINGS_SQL = f"""
SELECT * EXCLUDE (is_incoming),
       CASE WHEN NOT is_incoming THEN 'kept'
            WHEN count(*) OVER (PARTITION BY url, precio_usd) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM (SELECT *, false AS is_incoming FROM ({_STORED_LISTINGS_SQL})
      UNION ALL SELECT *, true FROM ({CLEANED_LISTINGS_SQL}))
QUALIFY row_number() OVER (PARTITION BY url, precio_usd
                           ORDER BY fecha_publicacion DESC NULLS LAST, is_incoming) = 1
"""

_FILLED_FEATURES_SQL = """
coalesce(estado, 'No Especificado') AS estado, coalesce(cochera, false) AS cochera
"""
_CITY_SQL = "CASE WHEN region = 'capital federal' THEN 'CABA' ELSE 'GBA' END"

ZONE_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY partido, region) AS zona_id, partido, region,
       {_CITY_SQL} AS ciudad, 'Buenos Aires' AS provincia, 'Argentina' AS pais
FROM propiedades WHERE partido IS NOT NULL GROUP BY partido, region
"""

CALENDAR_DIMENSION_SQL = """
SELECT strftime(fecha, '%Y%m%d')::BIGINT AS fecha_id, fecha, year(fecha)::INT AS anio,
       month(fecha)::INT AS mes, monthname(fecha) AS nombre_mes,
       strftime(fecha, '%Y-%m') AS anio_mes, quarter(fecha)::INT AS trimestre,
       dayname(fecha) AS dia_semana, isodow(fecha) > 5 AS es_fin_de_semana
FROM (SELECT DISTINCT fecha_publicacion AS fecha FROM propiedades) WHERE fecha IS NOT NULL
"""

OPERATION_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY tipo_operacion) AS tipo_operacion_id, tipo_operacion
FROM propiedades WHERE tipo_operacion IS NOT NULL GROUP BY tipo_operacion
"""

FEATURE_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY estado, cochera) AS caracteristicas_id, estado, cochera
FROM (SELECT DISTINCT {_FILLED_FEATURES_SQL} FROM propiedades)
"""


def _build_fact_sql(loads_sql: str) -> str:
    """Build the fact table query, applying the listings in ``loads_sql`` in ``load_no`` order."""

    def build_dimension_join(natural_key: str, surrogate_key: str) -> str:
        return f"""
        LEFT JOIN (SELECT {natural_key}, row_number() OVER (ORDER BY min(load_no), {natural_key}) AS {surrogate_key}
                   FROM listings WHERE {natural_key.split(",")[0]} IS NOT NULL GROUP BY {natural_key})
        USING ({natural_key})"""

    return f"""
    WITH listings AS (SELECT * REPLACE ({_FILLED_FEATURES_SQL}) FROM ({loads_sql}))
    SELECT md5(url || '|' || precio_usd::VARCHAR) AS row_hash, zona_id, tipo_operacion_id,
           strftime(fecha_publicacion, '%Y%m%d')::BIGINT AS fecha_id, caracteristicas_id,
           precio_usd, expensas_usd, precio_por_m2, m2_totales, m2_cubiertos, ambientes, url
    FROM listings
    {build_dimension_join("partido, region", "zona_id")}
    {build_dimension_join("tipo_operacion", "tipo_operacion_id")}
    {build_dimension_join("estado, cochera", "caracteristicas_id")}
    QUALIFY row_number() OVER (PARTITION BY url, precio_usd
                               ORDER BY fecha_publicacion DESC NULLS LAST, load_no) = 1
    """


FACT_SQL = _build_fact_sql(f"SELECT *, 1 AS load_no FROM ({_STORED_LISTINGS_SQL})")

MERGED_FACT_SQL = _build_fact_sql(
    f"SELECT *, 1 AS load_no FROM ({_STORED_LISTINGS_SQL})"
    f" UNION ALL SELECT *, 2 FROM ({CLEANED_LISTINGS_SQL})"
)

MARKET_LISTINGS_SQL = f"""
SELECT * REPLACE ({_FILLED_FEATURES_SQL}), {_CITY_SQL} AS ciudad, fecha_publicacion AS fecha,
       year(fecha)::INT AS anio, quarter(fecha)::INT AS trimestre,
       strftime(fecha, '%Y-%m') AS anio_mes
FROM propiedades
WHERE partido IS NOT NULL AND tipo_operacion IS NOT NULL AND fecha_publicacion IS NOT NULL
"""

LISTINGS_VIEW_SQL = f"""
SELECT md5(url || '|' || precio_usd::VARCHAR) AS row_hash, fecha, anio, month(fecha)::INT AS mes,
       monthname(fecha) AS nombre_mes, anio_mes, trimestre, partido, region, ciudad,
       'Buenos Aires' AS provincia, tipo_operacion, estado, cochera, precio_usd, expensas_usd,
       precio_por_m2, m2_totales, m2_cubiertos, ambientes, url
FROM ({MARKET_LISTINGS_SQL})
"""


def _mean_sql(column: str) -> str:
    return rounded_quotient(f"sum({column})", f"count({column})") + "::DOUBLE"


MARKET_BY_ZONE_SQL = f"""
SELECT region, partido, tipo_operacion, count(*) AS total_publicaciones,
       {_mean_sql("precio_usd")} AS precio_promedio_usd,
       round({percentile("precio_usd", 0.5)}, 2)::DOUBLE AS precio_mediana_usd,
       {_mean_sql("precio_por_m2")} AS precio_m2_promedio_usd, {_mean_sql("m2_totales")} AS m2_promedio
FROM ({MARKET_LISTINGS_SQL}) GROUP BY region, partido, tipo_operacion
"""

GROSS_YIELD_SQL = f"""
WITH market AS ({MARKET_BY_ZONE_SQL})
SELECT region, partido, sale.precio_mediana_usd AS precio_venta_mediana,
       rent.precio_mediana_usd AS alquiler_mensual_mediana,
       {rounded_quotient("1200 * alquiler_mensual_mediana::DECIMAL(15, 2)", "precio_venta_mediana")}
           ::DOUBLE AS yield_bruto_anual_pct
FROM market sale JOIN market rent USING (region, partido)
WHERE sale.tipo_operacion = 'venta' AND rent.tipo_operacion = 'alquiler'
"""

CRAWL_MARKET_SQL = f"WITH propiedades AS ({CLEANED_LISTINGS_SQL}) {MARKET_BY_ZONE_SQL}"

_KPIS_SQL = """
count(*) AS total_publicaciones, avg(precio_usd) AS precio_promedio_usd,
avg(precio_por_m2) AS precio_m2_promedio_usd, avg(m2_totales) AS m2_promedio
"""

KPI_SLICES_SQL = f"""
SELECT region, tipo_operacion, estado, cochera, ambientes, {_KPIS_SQL}
FROM ({MARKET_LISTINGS_SQL})
GROUP BY CUBE (region, tipo_operacion, estado, cochera, ambientes) HAVING count(*) > 0
"""

SELECTED_KPIS_SQL = f"""
SELECT region, partido, {_KPIS_SQL}
FROM ({MARKET_LISTINGS_SQL})
WHERE region IN ('gba zona norte', 'capital federal') AND tipo_operacion = 'venta' AND cochera
  AND fecha BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
GROUP BY region, partido
"""

LAYER_INVENTORY_SQL = f"""
WITH propiedades AS ({CLEANED_LISTINGS_SQL})
SELECT capa, table_name, 'EXTERNAL' AS table_type, registros FROM (
    SELECT 'BRONZE', 'properties_bronze', count(*) FROM properties_bronze
    UNION ALL SELECT 'SILVER', 'propiedades', count(*) FROM propiedades
    UNION ALL SELECT 'GOLD', 'fact_propiedades', count(*) FROM propiedades
    UNION ALL SELECT 'GOLD', 'dim_zona', count(*) FROM ({ZONE_DIMENSION_SQL})
    UNION ALL SELECT 'GOLD', 'dim_tiempo', count(*) FROM ({CALENDAR_DIMENSION_SQL})
    UNION ALL SELECT 'GOLD', 'dim_tipo_operacion', count(*) FROM ({OPERATION_DIMENSION_SQL})
    UNION ALL SELECT 'GOLD', 'dim_caracteristicas', count(*) FROM ({FEATURE_DIMENSION_SQL})
) tables (capa, table_name, registros)
ORDER BY capa, table_name
"""

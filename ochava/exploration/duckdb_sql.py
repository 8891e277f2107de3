"""DuckDB SQL equivalents of the exploration queries."""

from ochava.functions.duckdb_sql import (
    number,
    percentile,
    rounded_quotient,
    unsigned_number,
)

_PRICED_LISTINGS_SQL = f"""
SELECT * FROM (
    SELECT id, tipo_de_operacion, moneda, {unsigned_number("precio")} AS precio,
           {unsigned_number("ambientes")} AS ambientes,
           {unsigned_number("metros_cuadrados_totales")} AS m2_totales,
           {unsigned_number("metros_cuadrados_cubiertos")} AS m2_cubiertos,
           {unsigned_number("antiguedad")} AS antiguedad,
           ubicacion, expensas, piso, cochera, estado, url, zona, fecha, source_file,
           ingestion_timestamp
    FROM properties_bronze)
WHERE precio > 0 AND tipo_de_operacion IN ('venta', 'alquiler') AND moneda IN ('ARS', 'USD')
"""

_USD_LISTINGS_SQL = f"""
SELECT * EXCLUDE (moneda)
         REPLACE (if(moneda = 'ARS', floor(precio / 15200 + 0.5) * 10, precio) AS precio)
FROM ({_PRICED_LISTINGS_SQL})
"""

PRICE_BOUNDS_SQL = f"""
SELECT tipo_de_operacion, {percentile("precio", 0.05)} AS p05, {percentile("precio", 0.95)} AS p95
FROM ({_USD_LISTINGS_SQL}) GROUP BY tipo_de_operacion
"""

EXPLORED_LISTINGS_SQL = f"""
SELECT priced.* FROM ({_USD_LISTINGS_SQL}) priced JOIN ({PRICE_BOUNDS_SQL}) USING (tipo_de_operacion)
WHERE precio BETWEEN p05 AND p95
"""

STAGE_COUNTS_SQL = f"""
SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS row_count FROM properties_bronze
UNION ALL SELECT 2, 'parsed', count(*) FROM properties_bronze
UNION ALL SELECT 3, 'priced', count(*) FROM ({_PRICED_LISTINGS_SQL})
UNION ALL SELECT 4, 'trimmed', count(*) FROM ({EXPLORED_LISTINGS_SQL})
"""

_ROW_COUNT_SQL = "SELECT count(*) FROM properties_bronze"


def _non_null_counts_sql(table: str) -> str:
    return f"""SELECT * FROM (SELECT count(COLUMNS(*)) FROM {table})
               UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))"""


NULL_PROFILE_SQL = f"""
SELECT replace(replace(ltrim(column_name, '_'), 'metros_cuadrados', 'm2'), '_de_', '_')
           AS column_name,
       all_rows - non_null_count AS null_count,
       {rounded_quotient("100 * null_count", "all_rows")}::DOUBLE AS pct_nulls,
       CASE WHEN pct_nulls > 50 THEN 'Descartar o Imputar en Silver (>50% null)'
            WHEN pct_nulls > 0 THEN 'Imputar o Filtrar' ELSE 'Limpia / Clave' END AS action_flag
FROM (SELECT *, ({_ROW_COUNT_SQL}) AS all_rows FROM ({_non_null_counts_sql("properties_bronze")}))
"""


def _schema_profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           non_null_count
    FROM (SELECT *, (row_number() OVER ())::INT AS column_no FROM (DESCRIBE {table}))
    JOIN ({_non_null_counts_sql(table)}) USING (column_name)
    """


SCHEMA_PROFILE_SQL = "UNION ALL".join(
    map(_schema_profile_sql, ("properties_bronze", "propiedades"))
)


def _distribution_sql(column: str, scale: int = 2) -> str:
    return f"""
    SELECT '{column}' AS column_name, {column} AS raw_value, count(*) AS total,
           {rounded_quotient("100 * count(*)", _ROW_COUNT_SQL, scale)}::DOUBLE AS pct
    FROM properties_bronze GROUP BY {column}
    """


CATEGORY_DISTRIBUTION_SQL = "UNION ALL".join(
    (
        _distribution_sql("tipo_de_operacion", 4),
        _distribution_sql("moneda", 4),
        _distribution_sql("estado"),
    )
)

ROOMS_DISTRIBUTION_SQL = f"""
SELECT raw_value, {number("raw_value")}::DOUBLE::FLOAT AS ambientes, total AS total_ambiente,
       pct AS pct_ambiente
FROM ({_distribution_sql("ambientes")})
"""

FREQUENT_ZONES_SQL = f"""
SELECT raw_value AS zona, total AS total_zona, pct AS pct_zona
FROM ({_distribution_sql("zona")}) WHERE pct >= 0.5
"""


def _rounded_stats_sql(**stats: str) -> str:
    return ", ".join(
        f"round(({expr})::VARCHAR::DECIMAL(38, 8), 2)::DOUBLE AS {name}"
        for name, expr in stats.items()
    )


_PRICE_STATS_SQL = _rounded_stats_sql(
    precio_min="min(precio)",
    precio_max="max(precio)",
    precio_promedio="avg(precio)",
    precio_p05=percentile("precio", 0.05),
    precio_p10=percentile("precio", 0.1),
    precio_p25=percentile("precio", 0.25),
    precio_mediana=percentile("precio", 0.5),
    precio_p75=percentile("precio", 0.75),
    precio_p90=percentile("precio", 0.9),
    precio_p95=percentile("precio", 0.95),
)

PRICE_SUMMARY_SQL = f"""
SELECT moneda, tipo_de_operacion, count(*) AS cantidad, {_PRICE_STATS_SQL}
FROM ({_PRICED_LISTINGS_SQL}) GROUP BY ALL
"""

_AREA_STATS_SQL = _rounded_stats_sql(
    minimo="min(area)",
    maximo="max(area)",
    promedio="avg(area)",
    p001=percentile("area", 0.001),
    mediana=percentile("area", 0.5),
    p999=percentile("area", 0.999),
)

AREA_SUMMARY_SQL = "UNION ALL".join(f"""
    SELECT 'metros_cuadrados_{area_type}' AS columna, count(*) AS cantidad_no_nulos, {_AREA_STATS_SQL}
    FROM (SELECT m2_{area_type} AS area FROM ({EXPLORED_LISTINGS_SQL})) WHERE area > 0
    """ for area_type in ("totales", "cubiertos"))

_DUPLICATES_SQL = f"""
SELECT count(*) AS repetidos, precio, url FROM ({EXPLORED_LISTINGS_SQL})
GROUP BY ALL HAVING repetidos > 1
"""

DUPLICATE_SUMMARY_SQL = f"""
SELECT count(*) AS registros_repetidos, sum(repetidos)::BIGINT AS total_registros_repetidos,
       sum(repetidos - 1)::BIGINT AS total_extras
FROM ({_DUPLICATES_SQL})
"""

TOP_DUPLICATES_SQL = (
    f"{_DUPLICATES_SQL} ORDER BY repetidos DESC, precio, url NULLS LAST LIMIT 5"
)

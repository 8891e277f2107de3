"""DuckDB SQL equivalents of the data quality checks."""

from ochava.plans.duckdb_sql import (
    FACT_SQL,
    CHECKED_ROWS_SQL,
    KNOWN_CURRENCY_SQL,
    LISTINGS_VIEW_SQL,
    ROOM_LABEL_SQL,
    TYPED_ROWS_SQL,
    VALID_ROWS_SQL,
    ZONE_MATCHES_SQL,
)
from ochava.sources.duckdb_sql import CSV_FIELDS_SQL
from ochava.sources.landing import HEADER
from ochava.sources.tables import SOURCE_COLUMNS

FILE_AUDIT_SQL = f"""
SELECT file_name,
       CASE WHEN names = expected THEN 'accepted'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            ELSE 'drifted' END AS status,
       len([name FOR name IN expected IF name NOT IN names])::INT AS missing_columns,
       list_unique([name FOR name IN names IF name NOT IN expected])::INT AS unknown_columns,
       data_lines, if(names = expected, malformed, NULL) AS malformed_lines,
       nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
FROM (
    SELECT file_name, string_split('{HEADER}', ',') AS expected,
           coalesce(string_split(any_value(line_text) FILTER (line_no = 1), ','), []) AS names,
           count(*) FILTER (is_data) AS data_lines,
           count(*) FILTER (is_data AND width <> {len(SOURCE_COLUMNS)}) AS malformed,
           list((line_no, line_text) ORDER BY line_no) AS content
    FROM (SELECT *, line_no > 1 AND trim(line_text, ' ') <> '' AS is_data,
                 len({CSV_FIELDS_SQL}) AS width
          FROM landing_lines)
    GROUP BY file_name)
"""

REJECTED_ROWS_SQL = f"""
SELECT id, url, coalesce(failure, 'duplicate') AS reason FROM ({CHECKED_ROWS_SQL})
QUALIFY failure IS NOT NULL OR row_number() OVER (
    PARTITION BY failure, url, precio_usd ORDER BY fecha_publicacion DESC, id) > 1
"""

UNMAPPED_VALUES_SQL = f"""
SELECT column_name, raw_value, count(*) AS row_count, count(DISTINCT url) AS url_count,
       min(ingestion_timestamp) AS first_seen
FROM (
    SELECT url, ingestion_timestamp,
           if(tipo_de_operacion IN ('venta', 'alquiler'), NULL, tipo_de_operacion)
               AS tipo_de_operacion,
           if({KNOWN_CURRENCY_SQL}, NULL, moneda) AS moneda,
           if(lower(estado) IN (SELECT spelling FROM estado_synonyms), NULL, estado) AS estado,
           if({ROOM_LABEL_SQL} = 'No Especificado', ambientes, NULL) AS ambientes,
           if(zona IN (SELECT zona FROM ({ZONE_MATCHES_SQL}) WHERE target_column = 'partido'),
              NULL, zona) AS zona,
           if(stated_date IS NULL, fecha, NULL) AS fecha
    FROM ({TYPED_ROWS_SQL}))
UNPIVOT (raw_value FOR column_name IN (tipo_de_operacion, moneda, estado, ambientes, zona, fecha))
GROUP BY column_name, raw_value
"""

RULE_COVERAGE_SQL = f"""
SELECT match_order, target_column, zone_label,
       coalesce(sum(row_count), 0)::BIGINT AS matched_rows,
       coalesce(sum(row_count) FILTER (winner = match_order), 0)::BIGINT AS won_rows,
       coalesce(sum(row_count) FILTER (winning_label <> zone_label), 0)::BIGINT AS conflict_rows
FROM zone_rules LEFT JOIN (
    SELECT match_order, row_count, min(match_order) OVER rivals AS winner,
           arg_min(zone_label, match_order) OVER rivals AS winning_label
    FROM ({ZONE_MATCHES_SQL}) WINDOW rivals AS (PARTITION BY zona, target_column)
) USING (match_order)
GROUP BY ALL
"""

DELIVERY_QUALITY_SQL = f"""
SELECT ingestion_timestamp, count(DISTINCT source_file) AS file_count, count(*) AS row_count,
       count(_rescued_data) AS rescued_rows, count(*) FILTER (is_valid) AS valid_rows,
       count(*) FILTER (stated_date IS NULL) AS undated_rows,
       count(*) FILTER (ingestion_timestamp::DATE - stated_date > 7) AS late_rows,
       count(*) FILTER (first_sent < ingestion_timestamp) AS resent_rows
FROM (SELECT *, min(ingestion_timestamp) OVER (PARTITION BY {HEADER}) AS first_sent
      FROM ({TYPED_ROWS_SQL}))
GROUP BY ingestion_timestamp
"""

PRICE_DRIFT_SQL = f"""
WITH prices AS (
    SELECT tipo_operacion, ingestion_timestamp AS sent, precio_usd FROM ({VALID_ROWS_SQL})
    WHERE precio_usd IS NOT NULL
), deliveries AS (
    SELECT tipo_operacion, sent AS ingestion_timestamp, count(*) AS row_count,
           lag(sent) OVER in_time AS previous_delivery, lag(count(*)) OVER in_time AS previous_count
    FROM prices GROUP BY tipo_operacion, sent
    WINDOW in_time AS (PARTITION BY tipo_operacion ORDER BY sent)
), gaps AS (
    SELECT deliveries.*,
           abs(count(*) FILTER (sent = ingestion_timestamp) OVER up_to / row_count
               - count(*) FILTER (sent = previous_delivery) OVER up_to / previous_count) AS gap
    FROM deliveries JOIN prices USING (tipo_operacion)
    WHERE sent IN (ingestion_timestamp, previous_delivery)
    WINDOW up_to AS (PARTITION BY tipo_operacion, ingestion_timestamp ORDER BY precio_usd)
)
SELECT tipo_operacion, ingestion_timestamp, row_count, previous_delivery, max(gap) AS distance
FROM gaps GROUP BY ALL
"""

LAYER_COUNTS_SQL = f"""
SELECT 'Bronze (properties_bronze)' AS tabla, count(*) AS registros FROM properties_bronze
UNION ALL SELECT 'Silver (propiedades)', count(DISTINCT (url, precio_usd))
FROM ({CHECKED_ROWS_SQL}) WHERE failure IS NULL
"""

STAR_INTEGRITY_SQL = f"""
SELECT check_name, row_count FROM (
    SELECT (SELECT count(*) FROM propiedades) AS silver_rows, count(*) AS fact_rows,
           (SELECT count(*) FROM ({LISTINGS_VIEW_SQL})) AS view_rows,
           count(*) - count(DISTINCT row_hash) AS repeated_row_hash,
           count(*) - count(zona_id) AS unresolved_zona,
           count(*) - count(tipo_operacion_id) AS unresolved_tipo_operacion,
           count(*) - count(fecha_id) AS unresolved_fecha,
           count(*) - count(caracteristicas_id) AS unresolved_caracteristicas
    FROM ({FACT_SQL}))
UNPIVOT (row_count FOR check_name IN (COLUMNS(*)))
"""

_CURRENT_PRICE_SQL = (
    "first(precio_usd ORDER BY fecha_publicacion DESC NULLS LAST, precio_usd)"
)

REFRESH_DIFF_SQL = f"""
SELECT url,
       CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed'
            WHEN old_price <> new_price THEN 'repriced' ELSE 'same' END AS status,
       old_price, new_price, (new_price - old_price)::DECIMAL(15, 2) AS price_change
FROM (SELECT url, {_CURRENT_PRICE_SQL} AS old_price FROM propiedades GROUP BY url)
FULL JOIN (SELECT url, {_CURRENT_PRICE_SQL} AS new_price FROM ({CHECKED_ROWS_SQL})
           WHERE failure IS NULL GROUP BY url) USING (url)
"""

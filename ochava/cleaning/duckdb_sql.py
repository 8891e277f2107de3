"""DuckDB SQL equivalents of the cleaning queries."""

from ochava.functions.duckdb_sql import percentile, rounded_quotient
from ochava.plans.duckdb_sql import (
    IN_PESOS_SQL,
    ROOM_LABEL_SQL,
    VALID_ROWS_SQL,
    ZONE_JOIN_SQL,
)

DAILY_RATE_PRICES_SQL = f"""
SELECT id, url, fecha_publicacion, precio_usd,
       if({IN_PESOS_SQL}, quoted_on, NULL) AS rate_date,
       if({IN_PESOS_SQL}, coalesce(rate, 1520), NULL) AS ars_per_usd,
       if({IN_PESOS_SQL}, {rounded_quotient("amount", "ars_per_usd")}, precio_usd)
           AS precio_usd_daily
FROM ({VALID_ROWS_SQL}) ASOF LEFT JOIN (
    SELECT rate_date AS quoted_on, last(ars_per_usd ORDER BY published_at, ars_per_usd) AS rate
    FROM fx_rates WHERE ars_per_usd > 0 GROUP BY rate_date
) ON fecha_publicacion >= quoted_on
WHERE precio_usd IS NOT NULL
"""

ZONE_TRIMMED_PRICES_SQL = f"""
WITH listings AS (
    SELECT id, url, region, partido, tipo_operacion, {ROOM_LABEL_SQL} AS ambientes, precio_usd
    FROM ({VALID_ROWS_SQL}) {ZONE_JOIN_SQL}
), bounds AS (
    SELECT region, partido, tipo_operacion, ambientes, {percentile("precio_usd", 0.05)} AS low,
           {percentile("precio_usd", 0.95)} AS high
    FROM listings GROUP BY ALL
)
SELECT listings.*, low::DOUBLE AS p05_precio, high::DOUBLE AS p95_precio
FROM listings NATURAL JOIN bounds WHERE precio_usd BETWEEN low AND high
"""

CLIPPED_PRICES_SQL = f"""
WITH RECURSIVE remaining AS (
    SELECT partido, tipo_operacion, precio_usd / m2_totales AS price_m2, 0 AS step
    FROM ({VALID_ROWS_SQL}) {ZONE_JOIN_SQL} WHERE precio_usd > 0 AND m2_totales > 0
    UNION ALL
    SELECT partido, tipo_operacion, price_m2, step + 1 FROM (
        SELECT *, abs(ln(price_m2) - avg(ln(price_m2)) OVER market)
                  > 3 * stddev_samp(ln(price_m2)) OVER market + 1e-12 AS is_absurd
        FROM remaining WINDOW market AS (PARTITION BY partido, tipo_operacion))
    QUALIFY NOT is_absurd AND bool_or(is_absurd) OVER (PARTITION BY partido, tipo_operacion)
)
SELECT partido, tipo_operacion, max(count(*)) OVER market AS row_count, count(*) AS kept_rows,
       step AS rounds, min(price_m2) AS min_price_m2, max(price_m2) AS max_price_m2,
       exp(avg(ln(price_m2))) AS typical_price_m2
FROM remaining GROUP BY partido, tipo_operacion, step
WINDOW market AS (PARTITION BY partido, tipo_operacion)
QUALIFY step = max(step) OVER market
"""

IMPUTED_ATTRIBUTES_SQL = """
SELECT propiedad_id,
       coalesce(covered, m2_totales * coalesce(median(share) OVER peers, median(share) OVER ()))
           AS m2_cubiertos,
       coalesce(age, median(age) OVER peers, median(age) OVER ()) AS antiguedad,
       covered IS NULL AS area_was_missing, age IS NULL AS age_was_missing
FROM (SELECT *, m2_cubiertos::DOUBLE AS covered, nullif(antiguedad, 999)::DOUBLE AS age,
             if(m2_cubiertos > 0 AND m2_totales > 0, m2_cubiertos / m2_totales, NULL) AS share
      FROM propiedades)
WINDOW peers AS (PARTITION BY partido, ambientes)
"""

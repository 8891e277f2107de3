"""DuckDB reference queries for the streaming jobs' results after processing all bronze rows."""

from ochava.functions.duckdb_sql import percentile
from ochava.plans.duckdb_sql import VALID_ROWS_SQL, ZONE_JOIN_SQL

_PRICED_ROWS_SQL = f"SELECT * FROM ({VALID_ROWS_SQL}) WHERE precio_usd IS NOT NULL"

LATEST_LISTINGS_SQL = f"""
SELECT url, precio_usd, fecha_publicacion, id, tipo_operacion, expensas_usd, m2_totales,
       m2_cubiertos, count(*) OVER listing AS sightings
FROM ({_PRICED_ROWS_SQL}) WINDOW listing AS (PARTITION BY url, precio_usd)
QUALIFY row_number() OVER (listing ORDER BY fecha_publicacion DESC, id, tipo_operacion,
                                            expensas_usd, m2_totales, m2_cubiertos) = 1
"""

PRICE_CHANGES_SQL = f"""
SELECT url, ingestion_timestamp, lag(ingestion_timestamp) OVER ad AS previous_delivery,
       lag(new_price) OVER ad AS old_price, new_price, new_price / old_price AS price_ratio
FROM (SELECT url, ingestion_timestamp, min(precio_usd) AS new_price FROM ({_PRICED_ROWS_SQL})
      WHERE precio_usd > 0 GROUP BY ALL)
WINDOW ad AS (PARTITION BY url ORDER BY ingestion_timestamp) QUALIFY old_price <> new_price
"""

LIFECYCLE_EVENTS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT url, ingestion_timestamp AS seen_at FROM ({VALID_ROWS_SQL})
), silences AS (
    SELECT url, seen_at + INTERVAL 28 DAYS AS delisted_at FROM seen earlier
    WHERE delisted_at < (SELECT max(seen_at) FROM seen) AND NOT EXISTS (
        SELECT 1 FROM seen WHERE url = earlier.url AND seen_at > earlier.seen_at
                             AND seen_at <= earlier.seen_at + INTERVAL 28 DAYS)
)
SELECT url, min(seen_at) AS event_time, 'listed' AS event_type FROM seen GROUP BY url
UNION ALL SELECT url, delisted_at, 'delisted' FROM silences
UNION ALL SELECT url, min(seen_at), 'relisted' FROM silences JOIN seen USING (url)
          WHERE seen_at > delisted_at GROUP BY url, delisted_at
"""

WEEKLY_MARKET_SQL = f"""
SELECT date_trunc('week', stated_date)::DATE AS week_start, region, tipo_operacion,
       count(*) AS row_count, min(precio_usd) AS min_price, max(precio_usd) AS max_price,
       avg(precio_usd) AS mean_price
FROM ({_PRICED_ROWS_SQL}) {ZONE_JOIN_SQL} WHERE stated_date IS NOT NULL GROUP BY ALL
"""

OUTLIER_ALERTS_SQL = f"""
SELECT id, url, source_file, partido, tipo_operacion, precio_usd, low::DOUBLE AS low_price,
       high::DOUBLE AS high_price,
       CASE WHEN low IS NULL THEN 'no_history' WHEN precio_usd < low THEN 'low'
            WHEN precio_usd > high THEN 'high' END AS alert
FROM ({_PRICED_ROWS_SQL}) {ZONE_JOIN_SQL} LEFT JOIN (
    SELECT partido, tipo_operacion, {percentile("precio_usd", 0.05)} AS low,
           {percentile("precio_usd", 0.95)} AS high
    FROM propiedades GROUP BY ALL
) USING (partido, tipo_operacion)
WHERE alert IS NOT NULL
"""

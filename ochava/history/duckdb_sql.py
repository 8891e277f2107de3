"""DuckDB reference SQL for the listing history queries."""

from ochava.plans.duckdb_sql import VALID_ROWS_SQL, ZONE_JOIN_SQL

_OBSERVATIONS_SQL = f"SELECT * FROM ({VALID_ROWS_SQL}) WHERE stated_date IS NOT NULL"

PRICE_HISTORY_SQL = f"""
WITH days AS (
    SELECT url, stated_date, min(precio_usd) AS price FROM ({_OBSERVATIONS_SQL})
    WHERE precio_usd IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT url, price, min(stated_date) AS valid_from, count(*) AS days_seen
    FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY stated_date)
                    - row_number() OVER (PARTITION BY url, price ORDER BY stated_date) AS run
          FROM days)
    GROUP BY url, price, run
)
SELECT url, (row_number() OVER ad)::INT AS version_no, price AS precio_usd,
       lag(price) OVER ad AS previous_price, valid_from, lead(valid_from) OVER ad AS valid_to,
       days_seen
FROM runs WINDOW ad AS (PARTITION BY url ORDER BY valid_from)
"""

MARKET_SPELLS_SQL = f"""
WITH days AS (
    SELECT url, stated_date,
           coalesce(stated_date - lag(stated_date) OVER (PARTITION BY url ORDER BY stated_date)
                    > 30, true) AS starts_spell
    FROM ({_OBSERVATIONS_SQL}) GROUP BY url, stated_date
)
SELECT url, spell_no, min(stated_date) AS first_day, max(stated_date) AS last_day,
       (last_day - first_day + 1)::INT AS days_listed, count(*) AS days_seen,
       (first_day - lag(last_day) OVER (PARTITION BY url ORDER BY spell_no))::INT AS days_off_market
FROM (SELECT *, (count_if(starts_spell) OVER (PARTITION BY url ORDER BY stated_date))::INT
                AS spell_no
      FROM days)
GROUP BY url, spell_no
"""

TIME_ON_MARKET_SQL = f"""
WITH sightings AS ({_OBSERVATIONS_SQL}), days AS (
    SELECT region, tipo_operacion, url, stated_date,
           stated_date - lag(stated_date, 1, stated_date) OVER ad > 30 AS is_back
    FROM sightings {ZONE_JOIN_SQL} WHERE stated_date <= ingestion_timestamp
    GROUP BY region, tipo_operacion, url, stated_date
    WINDOW ad AS (PARTITION BY region, tipo_operacion, url ORDER BY stated_date)
), spells AS (
    SELECT region, tipo_operacion, (max(stated_date) - min(stated_date) + 1)::INT AS length,
           max(stated_date) + 30 < (SELECT max(ingestion_timestamp)::DATE FROM sightings) AS is_over
    FROM (SELECT *, count_if(is_back) OVER ad AS spell FROM days
          WINDOW ad AS (PARTITION BY region, tipo_operacion, url ORDER BY stated_date))
    GROUP BY region, tipo_operacion, url, spell
), steps AS (
    SELECT region, tipo_operacion, days_listed, count(*) AS at_risk,
           count(*) FILTER (is_over AND length = days_listed) AS ended
    FROM (SELECT DISTINCT region, tipo_operacion, length AS days_listed FROM spells)
    NATURAL JOIN spells WHERE length >= days_listed GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY region, tipo_operacion
                                             ORDER BY days_listed) AS still_listed
FROM steps
"""

ACTIVE_SUPPLY_SQL = f"""
WITH active AS (
    SELECT DISTINCT stated_date + unnest(range(30))::INT AS fecha, region, tipo_operacion, url
    FROM ({_OBSERVATIONS_SQL}) {ZONE_JOIN_SQL}
)
SELECT fecha, region, tipo_operacion, count(*) AS active_urls,
       count(*) - count(was_active) AS entered_urls
FROM active
NATURAL LEFT JOIN (SELECT * REPLACE (fecha + 1 AS fecha), true AS was_active FROM active)
GROUP BY ALL
"""

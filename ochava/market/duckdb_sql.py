"""DuckDB SQL implementations of the market analytics queries."""

from ochava.plans.duckdb_sql import MARKET_LISTINGS_SQL

# Convert prices to integer cents so that their medians are exactly representable as doubles.
_LISTINGS_SQL = f"""
SELECT *, (precio_usd * 100)::BIGINT AS cents, (precio_por_m2 * 100)::BIGINT AS unit_cents
FROM ({MARKET_LISTINGS_SQL})
"""
_UNIT_PRICED_SQL = f"SELECT * FROM ({_LISTINGS_SQL}) WHERE precio_por_m2 > 0"

GEO_ROLLUP_SQL = f"""
SELECT tipo_operacion,
       CASE grouping(ciudad, region, partido) WHEN 0 THEN 'partido' WHEN 1 THEN 'region'
            WHEN 3 THEN 'ciudad' ELSE 'total' END AS geo_level,
       ciudad, region, partido, count(*) AS listings, count(DISTINCT url) AS url_count,
       median(cents) / 100 AS median_price, median(unit_cents) / 100 AS median_price_m2
FROM ({_LISTINGS_SQL}) GROUP BY tipo_operacion, ROLLUP (ciudad, region, partido)
"""

PRICE_HISTOGRAM_SQL = f"""
SELECT region, tipo_operacion, band_start, count(*) AS listings,
       count(*) / sum(count(*)) OVER market AS share,
       sum(count(*)) OVER (market ORDER BY band_start) / sum(count(*)) OVER market
           AS cumulative_share
FROM (SELECT *, if(tipo_operacion = 'alquiler', 50, 10000) AS width,
             floor(precio_usd / width)::BIGINT * width AS band_start
      FROM ({_LISTINGS_SQL}))
GROUP BY region, tipo_operacion, band_start WINDOW market AS (PARTITION BY region, tipo_operacion)
"""

DISTRICT_RANKING_SQL = f"""
WITH ranks AS (
    SELECT tipo_operacion, anio, trimestre, partido, count(*) AS listings,
           median(unit_cents) / 100 AS median_price_m2,
           (rank() OVER (PARTITION BY tipo_operacion, anio, trimestre
                         ORDER BY median(unit_cents) DESC))::INT AS price_rank
    FROM ({_UNIT_PRICED_SQL}) WHERE partido <> 'no especifica'
    GROUP BY tipo_operacion, anio, trimestre, partido
)
SELECT ranks.*, earlier.price_rank AS previous_rank
FROM ranks LEFT JOIN ranks earlier
    ON (earlier.tipo_operacion, earlier.partido, earlier.anio * 4 + earlier.trimestre + 1)
       = (ranks.tipo_operacion, ranks.partido, ranks.anio * 4 + ranks.trimestre)
"""

MONTHLY_TREND_SQL = f"""
WITH months AS (
    SELECT region, tipo_operacion, anio_mes, anio * 12 + month(fecha) AS month_no,
           count(*) AS listings, median(unit_cents) / 100 AS price
    FROM ({_UNIT_PRICED_SQL}) GROUP BY ALL
)
SELECT region, tipo_operacion, months.anio_mes, months.listings, months.price AS median_price_m2,
       months.price / last_month.price AS ratio_to_last_month,
       months.price / last_year.price AS ratio_to_last_year
FROM months
LEFT JOIN (SELECT * REPLACE (month_no + 1 AS month_no) FROM months) last_month
    USING (region, tipo_operacion, month_no)
LEFT JOIN (SELECT * REPLACE (month_no + 12 AS month_no) FROM months) last_year
    USING (region, tipo_operacion, month_no)
"""

ROLLING_PRICE_SQL = f"""
SELECT DISTINCT partido, tipo_operacion, fecha,
       count(*) OVER (PARTITION BY partido, tipo_operacion, fecha) AS listings,
       count(*) OVER recent AS listings_30d, avg(unit_cents) OVER recent / 100 AS mean_price_m2_30d,
       median(unit_cents) OVER recent / 100 AS median_price_m2_30d
FROM ({_UNIT_PRICED_SQL})
WINDOW recent AS (PARTITION BY partido, tipo_operacion ORDER BY fecha
                  RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

YIELD_BY_ROOMS_SQL = f"""
SELECT anio, partido, ambientes, count(*) FILTER (tipo_operacion = 'venta') AS sale_listings,
       count(*) FILTER (tipo_operacion = 'alquiler') AS rent_listings,
       median(cents) FILTER (tipo_operacion = 'venta') / 100 AS median_sale,
       median(cents) FILTER (tipo_operacion = 'alquiler') / 100 AS median_rent,
       1200 * median_rent / nullif(median_sale, 0) AS gross_yield_pct,
       median_sale / nullif(12 * median_rent, 0) AS payback_years
FROM ({_LISTINGS_SQL}) GROUP BY anio, partido, ambientes HAVING sale_listings > 0 AND rent_listings > 0
"""

FEE_BURDEN_SQL = f"""
SELECT region, partido, count(*) AS listings,
       count(*) FILTER (expensas_usd <= 0) AS no_fee_listings,
       count(*) FILTER (expensas_usd > precio_usd) AS suspect_listings, count(fee) AS fee_listings,
       median(fee) AS median_fee, median(fee + precio_usd) AS median_total_cost,
       sum(fee) / sum(fee + precio_usd) AS fee_share
FROM (SELECT *, if(expensas_usd BETWEEN 0.01 AND precio_usd, expensas_usd::DOUBLE, NULL) AS fee
      FROM ({_LISTINGS_SQL}))
WHERE tipo_operacion = 'alquiler' AND precio_usd > 0 GROUP BY region, partido
"""

FEATURE_PREMIUM_SQL = f"""
SELECT tipo_operacion, estado, cochera, count(*) AS listings, avg(ratio) AS mean_relative_price,
       median(ratio) AS median_relative_price
FROM (SELECT *, unit_cents / median(unit_cents) OVER peers AS ratio FROM ({_UNIT_PRICED_SQL})
      WINDOW peers AS (PARTITION BY partido, tipo_operacion, ambientes))
GROUP BY ALL
"""

UNDERPRICED_LISTINGS_SQL = f"""
WITH offers AS (
    SELECT * FROM ({_UNIT_PRICED_SQL}) WHERE tipo_operacion = 'venta'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fecha DESC, precio_usd, propiedad_id) = 1
), compared AS (
    SELECT *, count(*) OVER peers AS peer_count, median(unit_cents) OVER peers AS peer_cents
    FROM offers WINDOW peers AS (PARTITION BY partido, ambientes)
)
SELECT partido,
       (row_number() OVER (PARTITION BY partido ORDER BY unit_cents / peer_cents, url))::INT
           AS bargain_rank,
       propiedad_id, url, ambientes, precio_usd, peer_cents / 100 AS peer_median_m2,
       unit_cents / peer_cents AS price_ratio
FROM compared WHERE peer_count >= 5 AND unit_cents < peer_cents QUALIFY bargain_rank <= 10
"""

COMPARABLE_VALUES_SQL = f"""
WITH listings AS ({_UNIT_PRICED_SQL}), chosen AS (
    SELECT subject.propiedad_id, other.unit_cents AS comparable_cents
    FROM listings subject JOIN listings other USING (partido, tipo_operacion, ambientes)
    WHERE other.url <> subject.url AND other.fecha < subject.fecha
      AND other.m2_totales BETWEEN 0.8 * subject.m2_totales AND 1.2 * subject.m2_totales
    QUALIFY row_number() OVER (
        PARTITION BY subject.propiedad_id
        ORDER BY other.fecha DESC, abs(other.m2_totales - subject.m2_totales), other.unit_cents
    ) <= 10
)
SELECT propiedad_id, precio_usd, count(comparable_cents)::INT AS comparables,
       median(comparable_cents) / 100 * m2_totales AS estimated_usd
FROM listings LEFT JOIN chosen USING (propiedad_id) GROUP BY propiedad_id, precio_usd, m2_totales
"""

MIX_ADJUSTED_INDEX_SQL = f"""
SELECT region, tipo_operacion, anio_mes, count(*) AS listings,
       100 * sum(unit_cents) / sum(expected) AS price_index
FROM (SELECT *, avg(unit_cents) OVER stratum AS expected FROM ({_UNIT_PRICED_SQL})
      WINDOW stratum AS (PARTITION BY region, partido, tipo_operacion, ambientes))
GROUP BY ALL
"""

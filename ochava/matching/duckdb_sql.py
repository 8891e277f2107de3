"""DuckDB SQL implementations of the matching queries."""

from ochava.functions.duckdb_sql import number
from ochava.plans.duckdb_sql import VALID_ROWS_SQL, ZONE_JOIN_SQL

_FINGERPRINT_COLUMNS_SQL = "tipo_operacion, calle, numero, piso, m2_totales"

_FINGERPRINTED_SQL = f"""
SELECT * REPLACE (numero::INT AS numero) FROM (
    SELECT url, precio_usd, fecha_publicacion, tipo_operacion, lower(trim(calle, ' ')) AS calle,
           {number("numero")} AS numero, coalesce(lower(trim(piso, ' ')), '') AS piso, m2_totales
    FROM ({VALID_ROWS_SQL}))
WHERE calle NOT IN ('', 'sin calle') AND numero BETWEEN 1 AND 99999 AND numero = floor(numero)
  AND m2_totales > 0
"""

CROSS_LISTINGS_SQL = f"""
SELECT {_FINGERPRINT_COLUMNS_SQL}, count(DISTINCT url) AS url_count, min(url) AS kept_url,
       min(precio_usd) AS min_price, max(precio_usd) AS max_price
FROM ({_FINGERPRINTED_SQL}) GROUP BY ALL HAVING url_count > 1
"""


def _remap_to_ascii_sql(street: str) -> str:
    """Remap a street name to a per-pair ASCII alphabet, since DuckDB counts edits in bytes."""
    alphabet = "list_sort(list_distinct(string_split(a.calle || b.calle, '')))"
    letters = f"[chr(list_position({alphabet}, letter)) FOR letter IN string_split({street}, '')]"
    return f"array_to_string({letters}, '')"


NEAR_DUPLICATES_SQL = f"""
WITH ads AS (
    SELECT * FROM ({_FINGERPRINTED_SQL})
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fecha_publicacion DESC, {_FINGERPRINT_COLUMNS_SQL}) = 1
)
SELECT * FROM (
    SELECT a.url AS url_a, b.url AS url_b,
           levenshtein({_remap_to_ascii_sql("a.calle")}, {_remap_to_ascii_sql("b.calle")})::INT
               AS street_edits,
           abs(a.m2_totales - b.m2_totales)::DECIMAL(15, 2) AS area_gap
    FROM ads a JOIN ads b USING (tipo_operacion, numero, piso)
    WHERE a.url < b.url
      AND greatest(a.m2_totales, b.m2_totales) <= 1.02 * least(a.m2_totales, b.m2_totales))
WHERE street_edits <= 2
"""

AD_CLUSTERS_SQL = f"""
WITH RECURSIVE homes AS (
    SELECT DISTINCT url, {_FINGERPRINT_COLUMNS_SQL} FROM ({_FINGERPRINTED_SQL})
), links AS (
    SELECT DISTINCT a.url, b.url AS neighbour FROM homes a JOIN homes b USING ({_FINGERPRINT_COLUMNS_SQL})
), reached AS (
    SELECT DISTINCT url, url AS origin FROM ({VALID_ROWS_SQL})
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (url) WHERE origin < neighbour
)
SELECT url, min(origin) AS cluster_url, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY url
"""

REPOST_SHARE_SQL = f"""
SELECT partido, tipo_operacion, count(DISTINCT url) AS ads, count(DISTINCT cluster_url) AS clusters,
       (ads - clusters) / ads AS surplus_share
FROM ({VALID_ROWS_SQL}) {ZONE_JOIN_SQL} JOIN ({AD_CLUSTERS_SQL}) USING (url)
GROUP BY partido, tipo_operacion
"""

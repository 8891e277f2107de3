"""Estimate each listing's price from the most recent earlier listings of similar type and size.

A self-join would be quadratic within a segment (district, operation and room count), and a single
segment can hold a third of the market. Instead, segments are hashed into shards, and each shard is
ordered by segment and date and split into equal-sized tiles. Each listing is shuffled to its tile
once, where it is both valued and used as a comparable. When a segment spans a tile boundary,
listings that may still qualify as comparables are replicated to later tiles. Each tile is then
searched independently.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ochava.market.comparable_search import appraise_tile
from ochava.market.listings import unit_priced_listings
from ochava.operators.lookup import as_lookup
from ochava.operators.ranking import top_per_group

_SEGMENT_KEYS = ["partido", "tipo_operacion", "ambientes"]
# Segments are hashed into this many shards so that small segments can share a tile.
_NUM_SHARDS = 8
_RESULT_SCHEMA = "propiedad_id bigint, precio_usd decimal(15,2), comparables int, estimated_usd double"


def _tile_index(offset_expr: str, tile_rows: int) -> Column:
    return F.expr(f"({offset_expr}) div {tile_rows}")


def _assign_tiles(listings: DataFrame, tile_rows: int) -> DataFrame:
    """Add each listing's ``tile``, shard (``line``), and segment and day offsets in that shard.

    Day offsets are not needed for segments contained in a single tile, so they are left null.
    """
    segment_offsets = (
        listings.groupBy(*_SEGMENT_KEYS)
        .count()
        .withColumn("line", F.pmod(F.xxhash64(*_SEGMENT_KEYS), F.lit(_NUM_SHARDS)))
        .withColumn(
            "kind_end",
            F.sum("count").over(Window.partitionBy("line").orderBy(*_SEGMENT_KEYS)),
        )
        .withColumn("kind_start", F.col("kind_end") - F.col("count"))
        .withColumn("last_tile", _tile_index("kind_end - 1", tile_rows))
        .drop("count")
    )
    with_offsets = listings.join(as_lookup(segment_offsets), _SEGMENT_KEYS)

    segment_id_cols = ["line", "kind_start"]
    day_keys = [*segment_id_cols, "fecha_publicacion"]
    cumulative_window = Window.partitionBy(*segment_id_cols).orderBy(
        "fecha_publicacion"
    )
    day_offsets = (
        with_offsets.where(_tile_index("kind_start", tile_rows) < F.col("last_tile"))
        .groupBy(*day_keys)
        .count()
        .withColumn(
            "day_end", F.col("kind_start") + F.sum("count").over(cumulative_window)
        )
        .withColumn("day_start", F.col("day_end") - F.col("count"))
        .drop("count")
    )
    # If a day spans several tiles, distribute its listings across them by hash.
    row_offset_expr = "day_start + pmod(xxhash64(propiedad_id), day_end - day_start)"
    return with_offsets.join(as_lookup(day_offsets), day_keys, "left").withColumns(
        {
            "tile": _tile_index(f"coalesce({row_offset_expr}, kind_start)", tile_rows),
            "area": (F.col("m2_totales") * 100).cast("bigint"),
            "unit_price": (F.col("precio_por_m2") * 100).cast("bigint"),
        }
    )


def _cross_tile_candidates(
    tiled_listings: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return the listings that later tiles may need, with the offset at which each ``expires``.

    Candidates with the same segment and area rank the same for every subject: latest first, then
    lowest price. Only those with the subject's own URL are excluded. A candidate can therefore be
    pruned once ``k`` higher-ranked listings with its URL, or higher-ranked listings from ``k + 1``
    distinct URLs, are available.
    """
    area_keys = ["line", "kind_start", "area"]
    rank_order = [F.desc("day_start"), F.asc("unit_price"), F.asc("url")]
    # A day that continues into the next tile is not an earlier date for all subjects there,
    # so shortlist it separately.
    shortlist_keys = [*area_keys, "tile", "day_runs_on"]
    candidates = (
        tiled_listings.where("day_end IS NOT NULL AND tile < last_tile")
        .withColumn(
            "day_runs_on", _tile_index("day_end - 1", tile_rows) > F.col("tile")
        )
        .repartition(*shortlist_keys)
    )
    top_per_url = top_per_group(candidates, [*shortlist_keys, "url"], rank_order, k)
    shortlist = top_per_group(top_per_url, shortlist_keys, rank_order, 2 * k)

    def build_rank_window(*extra_keys: str) -> Window:
        return Window.partitionBy(*area_keys, *extra_keys).orderBy(*rank_order)

    lagged_day_end = F.lag("day_end", k)
    lagged_day_end_across_urls = lagged_day_end.over(build_rank_window("leads_url"))
    higher_ranked_window = build_rank_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        shortlist.repartition(*area_keys)
        .withColumns(
            {
                "leads_url": F.row_number().over(build_rank_window("url")) == 1,
                "outdone_by_own_url": lagged_day_end.over(build_rank_window("url")),
            }
        )
        .withColumn(
            "urls_suffice", F.when(F.col("leads_url"), lagged_day_end_across_urls)
        )
        .withColumn(
            "outdone_by_any_url", F.min("urls_suffice").over(higher_ranked_window)
        )
        .withColumn(
            "expires", F.least("outdone_by_own_url", "outdone_by_any_url", "kind_end")
        )
        .where("day_end < expires")
    )


def comparable_valuation(
    silver: DataFrame, k: int = 10, tile_rows: int = 250_000
) -> DataFrame:
    """Estimate each listing's price as its area times the median unit price of its comparables.

    Candidates share the listing's district, operation and room count, and have a different URL, an
    earlier date and 0.8 to 1.2 times its area. The ``k`` most recent are its comparables, with ties
    broken by closest area, then lowest unit price. The result is exact for any ``tile_rows``.
    """
    tiled_listings = _assign_tiles(unit_priced_listings(silver), tile_rows)
    comparison_cols = ["kind_start", "fecha_publicacion", "area", "url", "unit_price"]
    subjects = tiled_listings.select(
        "line", "tile", *comparison_cols, "propiedad_id", "precio_usd"
    )
    target_tiles = F.sequence(
        _tile_index("day_end", tile_rows), _tile_index("expires - 1", tile_rows)
    )
    candidates = (
        _cross_tile_candidates(tiled_listings, k, tile_rows)
        .withColumn("served", F.explode(target_tiles))
        .where("served > tile")
        .select("line", F.col("served").alias("tile"), *comparison_cols)
    )
    # Both sides share lineage; toDF gives one side new attribute IDs to avoid ambiguous columns.
    return (
        subjects.groupBy("line", "tile")
        .cogroup(candidates.toDF(*candidates.columns).groupBy("line", "tile"))
        .applyInArrow(partial(appraise_tile, k=k), _RESULT_SCHEMA)
    )

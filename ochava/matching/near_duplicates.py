"""Fuzzy matching of ads for the same property, allowing street typos and small area differences."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.functions.parsing import AMOUNT_TYPE
from ochava.functions.similarity import segment_keys, probe_keys
from ochava.matching.fingerprints import FINGERPRINT_COLUMNS, fingerprint_listings
from ochava.operators.lookup import as_lookup, broadcast_if_small
from ochava.operators.ranking import first_per_group
from ochava.sources.scratch import materialize

_ADDRESS_KEYS = ["tipo_operacion", "numero", "piso"]
_BLOCKING_KEYS = [*_ADDRESS_KEYS, "band"]
_PAIRS_PER_TASK = 5_000_000
# Up to this block size, pairwise comparison is cheaper than shuffling each ad once per street
# name segment.
_SMALL_BLOCK_MAX_ADS = 250


def _estimate_num_partitions(df: DataFrame, pairs: str) -> int:
    """Estimate the partition count from the expected number of pairs.

    Spark sizes tasks by their input, but here a small input can produce a very large output.
    """
    total_pairs = df.agg(F.sum(F.expr(pairs))).first()[0] or 0
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        int(total_pairs / _PAIRS_PER_TASK),
    )


def _area_band(max_area_ratio: Decimal, steps: int = 0) -> Column:
    """Return the log-scale band of a row's area after scaling it by ``max_area_ratio ** steps``."""
    # Add an epsilon so that rounding error in the logarithm cannot drop a matching pair.
    log_tolerance = math.log(max_area_ratio) + 1e-9
    return F.floor((F.ln("m2_totales") + steps * log_tolerance) / (4 * log_tolerance))


def _filter_similar_pairs(
    pairs: DataFrame, max_edits: int, max_area_ratio: Decimal
) -> DataFrame:
    """Keep pairs whose ``first`` and ``second`` match within both limits; add ``street_edits``."""
    first, second = F.col("first"), F.col("second")
    areas = (first.m2_totales, second.m2_totales)
    return (
        pairs.where(F.greatest(*areas) <= F.least(*areas) * max_area_ratio)
        .withColumn("street_edits", F.levenshtein(first.calle, second.calle, max_edits))
        .where("street_edits >= 0")
    )


def _join_in_tiles(left: DataFrame, right: DataFrame, shard_rows: int) -> DataFrame:
    """Join on ``block``, salting skewed blocks into tiles of about ``shard_rows ** 2`` pairs."""
    tagged_blocks = left.select("block", F.lit(True).alias("is_first")).union(
        right.select("block", F.lit(False))
    )
    side_counts = {
        "firsts": F.count_if("is_first"),
        "seconds": F.count_if(~F.col("is_first")),
    }
    shard_counts = (
        F.ceil(count / shard_rows).alias(name) for name, count in side_counts.items()
    )
    skewed_blocks = materialize(
        tagged_blocks.groupBy("block").agg(*shard_counts).where("firsts * seconds > 1")
    )
    num_partitions = _estimate_num_partitions(
        skewed_blocks, f"double(firsts * seconds) * {shard_rows**2}"
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = df.join(broadcast_if_small(skewed_blocks), "block", "left").fillna(
            1, list(side_counts)
        )
        salt = F.pmod(F.xxhash64(side), f"{side}s")
        other_salts = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}s") - 1))
        df = df.withColumns({f"{side}s": salt, f"{other_side}s": other_salts})
        return df.repartition(num_partitions, "block", *side_counts)

    # Force a sort-merge join: Spark estimates both sides from their file sizes, before the
    # explode, and might otherwise broadcast one.
    salted_right = add_salt(right, "second", "first").hint("merge")
    join_keys = ["block", *side_counts]
    return (
        add_salt(left, "first", "second").join(salted_right, join_keys).drop(*join_keys)
    )


def _similar_homes(
    fingerprints: DataFrame, max_edits: int, max_area_ratio: Decimal, shard_rows: int
) -> DataFrame:
    """Return unique pairs of similar fingerprints (``first``, ``second``) with their ad counts.

    Candidates are blocked on the address keys, area band and a street name segment. Fingerprints
    near a band boundary are replicated to the adjacent band so that no pair is missed.
    """
    lower_band, base_band, upper_band = (
        _area_band(max_area_ratio, steps) for steps in (-1, 0, 1)
    )

    def assign_blocks(side: str, bands: Column, street_keys: Column) -> DataFrame:
        return (
            fingerprints.withColumn("band", F.explode(bands))
            .withColumn("pieces", street_keys)
            .withColumn("piece", F.explode_outer("pieces"))
            .select(
                F.xxhash64(*_ADDRESS_KEYS, "band", "piece").alias("block"),
                F.struct(*FINGERPRINT_COLUMNS).alias(side),
                F.col("ads").alias(f"{side}_ads"),
            )
        )

    probe_side = assign_blocks(
        "first", F.array(base_band), probe_keys("calle", max_edits)
    )
    index_side = assign_blocks(
        "second", F.sequence(lower_band, upper_band), segment_keys("calle", max_edits)
    )
    first, second = F.col("first"), F.col("second")
    is_longer = F.length(first.calle) > F.length(second.calle)
    return (
        _join_in_tiles(probe_side, index_side, shard_rows)
        .where(" AND ".join(f"first.{name} = second.{name}" for name in _ADDRESS_KEYS))
        .where(
            is_longer
            | (first < second)
            | ((first == second) & (F.col("first_ads") > 1))
        )
        .transform(_filter_similar_pairs, max_edits, max_area_ratio)
        .distinct()
    )


def _pair_via_fingerprints(
    ads: DataFrame, max_edits: int, max_area_ratio: Decimal, shard_ads: int
) -> DataFrame:
    """Return unique pairs of similar ads, handling skew from ads sharing an address and area.

    Distinct fingerprints are compared first, and only the matches are expanded into ad pairs,
    which avoids generating pairs of ads that do not match.
    """
    fingerprints = materialize(
        ads.groupBy(*FINGERPRINT_COLUMNS).agg(F.count("*").alias("ads"))
    )

    def count_shards(ad_count_col: str) -> Column:
        return F.ceil(F.col(ad_count_col) / shard_ads)

    skewed_keys = fingerprints.where(F.col("ads") > shard_ads)
    shard = F.coalesce(F.pmod(F.xxhash64("url"), count_shards("ads")), F.lit(0))
    sharded = ads.join(skewed_keys, FINGERPRINT_COLUMNS, "left").select(
        F.struct(*FINGERPRINT_COLUMNS), shard, "url"
    )

    pairs = materialize(
        _similar_homes(fingerprints, max_edits, max_area_ratio, shard_ads)
    )
    num_partitions = _estimate_num_partitions(pairs, "double(first_ads) * second_ads")
    for side in ("first", "second"):
        shards = F.sequence(F.lit(0), count_shards(f"{side}_ads") - 1)
        pairs = (
            pairs.withColumn("shard", F.explode(shards))
            .repartition(num_partitions, side, "shard")
            .join(sharded.toDF(side, "shard", f"{side}_url"), [side, "shard"])
        )
    return pairs.where("first != second OR first_url < second_url")


def _assign_area_bands(ads: DataFrame, max_area_ratio: Decimal) -> DataFrame:
    """Assign each ad to its area ``band``, and to the next band if that could contain a match."""
    bands = F.sequence(_area_band(max_area_ratio), _area_band(max_area_ratio, 1))
    return ads.withColumn("band", F.explode(bands))


def _pair_directly(
    ads: DataFrame, max_edits: int, max_area_ratio: Decimal, min_partitions: int
) -> DataFrame:
    """Return unique pairs of similar ads by self-joining each block with a single shuffle."""
    num_partitions = max(
        min_partitions, int(ads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    banded_ads = _assign_area_bands(ads, max_area_ratio).repartition(
        num_partitions, *_BLOCKING_KEYS
    )

    def build_join_side(side: str) -> DataFrame:
        return banded_ads.select(
            *_BLOCKING_KEYS,
            F.struct(*FINGERPRINT_COLUMNS).alias(side),
            F.col("url").alias(f"{side}_url"),
            _area_band(max_area_ratio).alias(f"{side}_band"),
        )

    # A pair can appear in two blocks; keep it only in the band of the larger area.
    return (
        build_join_side("first")
        .join(build_join_side("second").hint("merge"), _BLOCKING_KEYS)
        .where("band = greatest(first_band, second_band) AND first_url < second_url")
        .transform(_filter_similar_pairs, max_edits, max_area_ratio)
    )


def near_duplicates(
    listings: DataFrame,
    max_edits: int = 2,
    max_area_ratio: Decimal = Decimal("1.02"),
    shard_ads: int = 500,
) -> DataFrame:
    """Return all pairs of ads with the same address keys and similar street names and areas.

    Each ad is represented by its latest fingerprint and blocked on its address keys (operation,
    street number and floor) and area band. Ads in small blocks are compared directly. Blocking on
    street name segments shuffles each fingerprint once per segment, so it is only worthwhile for
    addresses with a skewed block.

    Args:
        shard_ads: Target number of rows per shard when splitting a fingerprint's ads or a block's
            fingerprints, so that the pairs for a skewed key are spread across many tasks.
    """
    latest_first = [F.desc("fecha_publicacion"), *map(F.asc, FINGERPRINT_COLUMNS)]
    latest = first_per_group(fingerprint_listings(listings), ["url"], latest_first)
    ads = materialize(latest.select("url", *FINGERPRINT_COLUMNS))

    block_sizes = materialize(
        _assign_area_bands(ads, max_area_ratio).groupBy(*_BLOCKING_KEYS).count()
    )
    is_skewed = F.col("count") > min(shard_ads, _SMALL_BLOCK_MAX_ADS)
    skewed_addresses = as_lookup(block_sizes.where(is_skewed).select(*_ADDRESS_KEYS))
    skewed_ads, unskewed_ads = (
        ads.join(skewed_addresses, _ADDRESS_KEYS, how) for how in ("semi", "anti")
    )
    num_partitions = _estimate_num_partitions(
        block_sizes.where(~is_skewed), "double(count) * count"
    )

    output_cols = [
        F.least("first_url", "second_url").alias("url_a"),
        F.greatest("first_url", "second_url").alias("url_b"),
        "street_edits",
        F.expr("abs(first.m2_totales - second.m2_totales)")
        .cast(AMOUNT_TYPE)
        .alias("area_gap"),
    ]
    unskewed_pairs = _pair_directly(
        unskewed_ads, max_edits, max_area_ratio, num_partitions
    )
    skewed_pairs = _pair_via_fingerprints(
        skewed_ads, max_edits, max_area_ratio, shard_ads
    )
    return unskewed_pairs.select(*output_cols).union(skewed_pairs.select(*output_cols))

"""District prediction from address text using a decision list (Yarowsky, 1994).

Each word and phrase in an address is a feature. Only the highest-confidence feature, usually the
locality, determines the district, so street names and marketing text cannot outweigh it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.functions.parsing import normalize_text
from ochava.learning.holdout import is_held_out
from ochava.operators.barriers import keep_where
from ochava.operators.lookup import as_lookup
from ochava.plans.silver import classify_zones
from ochava.rules import UNKNOWN_ZONE, ZoneRule
from ochava.sources.scratch import materialize

# Added to each feature's count, so rare features score lower than common ones of equal purity.
_SMOOTHING = 0.5
# Base for packing a score into one integer: confidence in the high digits, district in the low.
_NUM_HASH_BUCKETS = 10**9


def _extract_address_features(addresses_df: DataFrame) -> DataFrame:
    """Explode each address into one row per distinct feature (``clue``) and drop its text."""
    text = F.lower(F.upper("ubicacion"))
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0)
    # Phrases are delimited by digits or punctuation. The prefix distinguishes them from words.
    phrases = F.transform(
        F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{M} ]*"), 0),
        lambda phrase: F.concat(F.lit("="), F.rtrim(phrase)),
    )
    features = F.array_distinct(F.concat(words, phrases))
    return addresses_df.withColumn("clue", F.explode(features)).drop("ubicacion")


def predict_districts(
    bronze_df: DataFrame, zone_rules: Sequence[ZoneRule]
) -> DataFrame:
    """Return each address's rule-based district, if unambiguous, and its text-based prediction."""
    rule_district = F.nullif("partido", F.lit(UNKNOWN_ZONE))
    addresses_df = materialize(
        classify_zones(bronze_df.where("ubicacion IS NOT NULL"), zone_rules)
        .groupBy("ubicacion")
        .agg(
            F.when(
                F.min(rule_district) == F.max(rule_district), F.min(rule_district)
            ).alias("known_partido")
        )
        .select(
            "ubicacion", is_held_out("ubicacion").alias("held_out"), "known_partido"
        )
        .withColumn("address", F.monotonically_increasing_id())
    )
    # Encode districts as integers to avoid a sort when selecting each address's best feature.
    districts = F.lit(sorted({rule.zone_label for rule in zone_rules})).cast(
        "array<string>"
    )
    confidence = F.max("count") / (F.sum("count") + _SMOOTHING)
    most_frequent_district = F.max(F.struct("count", "district"))["district"]
    packed_score = (
        F.floor(confidence * _NUM_HASH_BUCKETS) * _NUM_HASH_BUCKETS
        + most_frequent_district
    ).alias("verdict")
    train_df = addresses_df.where(
        "known_partido IS NOT NULL AND NOT held_out"
    ).withColumn("district", F.array_position(districts, F.col("known_partido")))
    decision_list_df = (
        _extract_address_features(train_df)
        .groupBy("clue", "district")
        .count()
        .groupBy("clue")
        .agg(packed_score)
    )
    # The most frequent district overall is ranked with the features and is used if none match.
    fallback_score = train_df.groupBy("district").count().agg(packed_score).scalar()

    best_scores_df = (
        _extract_address_features(addresses_df.select("address", "ubicacion"))
        .join(as_lookup(decision_list_df), "clue")
        .groupBy("address")
        .agg(F.max("verdict").alias("verdict"))
    )
    district_index = (F.greatest("verdict", fallback_score) % _NUM_HASH_BUCKETS).cast(
        "int"
    )
    return (
        addresses_df.join(best_scores_df, "address", "left")
        .withColumn("predicted_partido", F.element_at(districts, district_index))
        .drop("address", "verdict")
    )


def suggest_zone_districts(
    bronze_df: DataFrame, zone_rules: Sequence[ZoneRule]
) -> DataFrame:
    """Suggest the most frequent district among the addresses of each unmatched zone.

    A zone with many ``addresses`` and an ``agreement`` near 1 is a good candidate for a new rule.
    Low agreement indicates that the zone spans multiple districts.
    """
    unmatched_df = (
        classify_zones(bronze_df.where("zona IS NOT NULL"), zone_rules)
        .transform(keep_where, F.col("partido") == UNKNOWN_ZONE)
        .select(normalize_text(F.col("zona")).alias("zona"), "ubicacion")
        .distinct()
    )
    predictions_df = predict_districts(bronze_df, zone_rules)
    most_frequent_district = F.max(F.struct("count", "district"))["district"]
    return (
        unmatched_df.join(predictions_df, "ubicacion")
        .groupBy(
            "zona", F.coalesce("known_partido", "predicted_partido").alias("district")
        )
        .count()
        .groupBy("zona")
        .agg(
            most_frequent_district.alias("suggested_partido"),
            F.sum("count").alias("addresses"),
            (F.max("count") / F.sum("count")).alias("agreement"),
        )
    )

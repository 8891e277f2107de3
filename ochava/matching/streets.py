"""Street name standardization based on the spellings observed in listings.

Spellings that differ in case, accents, punctuation or abbreviation share a normalized key. A key is
a typo of another if they differ by a deleted, doubled or transposed letter and the data supports
it: the other key is several times as plausible, or it is more plausible and both share a property.
Plausibility grows with a key's property count and with the frequency, across street names, of the
n-grams that distinguish it from the other key. Letter substitutions and different numbers are not
treated as typos, because many real streets differ in just that way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.functions.parsing import parse_number
from ochava.functions.similarity import typo_variant_hashes
from ochava.operators.lookup import as_lookup, broadcast_if_small
from ochava.operators.ranking import first_per_group
from ochava.rules import NO_STREET
from ochava.sources.scratch import materialize

# Common abbreviations in Argentine street names, mapped to their expansions.
ABBREVIATIONS = {
    "av": "avenida",
    "avda": "avenida",
    "bv": "boulevard",
    "cnel": "coronel",
    "diag": "diagonal",
    "dr": "doctor",
    "gral": "general",
    "pje": "pasaje",
    "pte": "presidente",
    "sta": "santa",
    "tte": "teniente",
}
# Absolute discounting, as in n-gram models: an n-gram seen only once may well be noise.
_DISCOUNT = 0.75


def street_key(street: Column) -> Column:
    """Lowercase a street name, strip accents and punctuation, and expand abbreviations."""
    unaccented = F.translate(F.lower(street), "áéíóúüñàèìòùç", "aeiouunaeiouc")
    words = F.regexp_extract_all(
        F.regexp_replace(unaccented, r"\p{M}", ""), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    expansions = F.map_from_arrays(
        F.lit(list(ABBREVIATIONS)), F.lit(list(ABBREVIATIONS.values()))
    )
    expanded = F.transform(
        words, lambda word: F.coalesce(F.try_element_at(expansions, word), word)
    )
    return F.array_join(expanded, " ")


def _with_ngrams(keys: DataFrame) -> DataFrame:
    """Add ``runs``: the key's character 4-grams, each with its property count across all keys."""
    ngrams = F.regexp_extract_all(F.expr("' ' || key || '  '"), F.lit("(?=(.{4}))"))
    key_ngrams = keys.select(
        F.xxhash64("key").alias("hash"),
        "homes",
        F.explode(F.array_distinct(ngrams)).alias("run"),
    )
    ngram_counts = key_ngrams.groupBy("run").agg(F.sum("homes").alias("familiarity"))
    per_key = key_ngrams.join(as_lookup(ngram_counts), "run").groupBy("hash")
    per_key = per_key.agg(F.collect_list(F.struct("run", "familiarity")).alias("runs"))
    return keys.withColumn("hash", F.xxhash64("key")).join(per_key, "hash")


def _plausibility_score(key: Column, other: Column) -> Column:
    """Score a key as its property count times the discounted frequency of its rarest n-gram.

    N-grams shared with ``other`` cannot distinguish the two, so they are only used as a fallback.
    """
    min_frequency = F.array_min(F.array_except(key.runs, other.runs).familiarity)
    return key.homes * (
        F.coalesce(min_frequency, F.array_min(key.runs.familiarity)) - _DISCOUNT
    )


def _detect_typos(keys: DataFrame, homes: DataFrame, min_ratio: float) -> DataFrame:
    """Map each misspelled ``key`` to its ``intended`` key."""
    variants = keys.select(
        "hash", F.explode(typo_variant_hashes(F.col("key"))).alias("slip")
    )
    key_stats = keys.select("hash", F.struct("key", "homes", "runs"))
    observed = F.col("typed")
    intended = F.col("meant")
    # The hint stops Spark from broadcasting the variants, which are far larger than their source files.
    candidates = materialize(
        key_stats.toDF("slip", "typed")
        .join(variants.hint("merge"), "slip")
        .join(key_stats.toDF("hash", "meant"), "hash")
        .select(
            observed.key.alias("key"),
            intended.key.alias("intended"),
            _plausibility_score(observed, intended).alias("credibility"),
            _plausibility_score(intended, observed).alias("rival"),
        )
        .where("rival > credibility")
        .where(
            F.regexp_replace("key", r"\D", "")
            == F.regexp_replace("intended", r"\D", "")
        )
    )
    is_rare = F.col("rival") >= min_ratio * F.col("credibility")
    same_home_matches = (
        homes.join(broadcast_if_small(candidates.where(~is_rare)), "key")
        .join(
            homes.withColumnRenamed("key", "intended"),
            ["intended", "home"],
            "left_semi",
        )
        .select(*candidates.columns)
    )
    confirmed = materialize(candidates.where(is_rare).unionByName(same_home_matches))
    # Exclude corrections whose target is itself a typo.
    corrections = confirmed.join(
        confirmed.selectExpr("key AS intended"), "intended", "left_anti"
    )
    best_matches = first_per_group(
        corrections, ["key"], [F.desc("rival"), F.asc("intended")]
    )
    return best_matches.select("key", "intended")


def _canonical_spelling() -> Column:
    """Pick a key's most frequent mixed-case spelling, or else title-case its most frequent one."""
    cleaned = F.trim(F.regexp_replace("calle", r"[\s\p{Z}]+", " "))
    is_single_case = (cleaned == F.upper(cleaned)) | (cleaned == F.lower(cleaned))
    sort_key = F.struct(is_single_case, -F.col("homes"), F.length("calle"), "calle")
    return F.min_by(
        F.when(is_single_case, F.initcap(cleaned)).otherwise(cleaned), sort_key
    )


def build_street_lookup(listings: DataFrame, min_ratio: float = 8) -> DataFrame:
    """Map each raw ``calle`` in the typed listings to its ``standard_name``.

    ``variant`` classifies the raw value as ``standard``, ``spelling``, ``typo``, or ``placeholder``
    (text that is not a street name). ``homes`` counts the distinct (street number, area) pairs for
    the raw spelling, so reposts do not inflate its weight.

    Args:
        min_ratio: Minimum plausibility ratio of correction to typo when they share no property.
    """
    home = F.struct(parse_number(F.col("numero"), "double").alias("door"), "m2_totales")
    distinct_homes = materialize(
        listings.where("calle IS NOT NULL")
        .select("calle", home.alias("home"))
        .distinct()
    )
    spellings = materialize(
        distinct_homes.groupBy("calle")
        .agg(F.count("*").alias("homes"))
        .withColumn("key", street_key(F.col("calle")))
    )
    is_placeholder = F.col("key").isin("", NO_STREET)
    placeholders = spellings.where(is_placeholder).select(
        "calle", F.lit(NO_STREET.capitalize()), F.lit("placeholder"), "homes"
    )
    spellings = spellings.where(~is_placeholder)
    home_count = F.sum("homes").alias("homes")
    names = spellings.groupBy("key").agg(
        home_count, _canonical_spelling().alias("standard_name")
    )
    keys = materialize(_with_ngrams(names))
    homes = (
        distinct_homes.where("home.door > 0 AND home.m2_totales > 0")
        .join(broadcast_if_small(spellings), "calle")
        .select("key", "home")
    )

    variant = (
        F.when(F.col("key") != F.col("intended"), "typo")
        .when(F.col("calle") != F.col("standard_name"), "spelling")
        .otherwise("standard")
    )
    return (
        spellings.join(_detect_typos(keys, homes, min_ratio), "key", "left")
        .withColumn("intended", F.coalesce("intended", "key"))
        .join(keys.selectExpr("key AS intended", "standard_name"), "intended")
        .select("calle", "standard_name", variant.alias("variant"), "homes")
        .union(placeholders)
    )


def with_standard_streets(listings: DataFrame, street_lookup: DataFrame) -> DataFrame:
    """Replace each ``calle`` with its standard name, leaving unmatched values unchanged."""
    names = as_lookup(
        street_lookup.where("variant != 'standard'").select("calle", "standard_name")
    )
    joined = listings.join(names, "calle", "left")
    street = F.coalesce("standard_name", "calle")
    return joined.withColumn("calle", street).select(*listings.columns)

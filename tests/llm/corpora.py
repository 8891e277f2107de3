"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "key",
    "found",
    "fields",
    "row",
    "size",
    "tag",
    "count",
    "start",
    "_range",
    "a.b",
)
# Invented placeholder words used instead of real insults.
INSULTS = ["grubnik", "snarfle", "dolthead", "mückwart", "blorgo", "zibbet"]


def make_text(seed: object, n_words: int) -> str:
    """Generate random words. Different seeds are very unlikely to produce a shared phrase."""
    rng = random.Random(str(seed))
    letters = "abcdefghijklmnopqrstuvwxyzéñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = make_text((seed, i), 1)
    return " ".join(words)


def make_toxic_text(seed: int, n_words: int) -> str:
    """Generate random text that ends with three placeholder insults."""
    insults = random.Random(seed).sample(INSULTS, 3)
    return (
        f"{make_text(seed, n_words)} {insults[0]}, {insults[1].upper()}! “{insults[2]}”"
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def add_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' internal columns, each set to its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CLASHING_NAMES, *extra_names)}
    )


def clashes_survive(row) -> bool:
    """Return whether ``row`` preserves the default columns from :func:`add_clashing_columns`."""
    return all(row[name] == name for name in CLASHING_NAMES)

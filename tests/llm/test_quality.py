from collections import Counter

import numpy as np
import pytest

from ochava.llm import queries
from ochava.llm.quality import (
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.corpora import clashes_survive, make_text, add_clashing_columns

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_language_docs_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string, lang string")


def make_text_with_stopwords(seed, n_words, stopwords):
    """Generate synthetic text in which every third word is a stopword."""
    words = make_text(seed, n_words).split()
    return " ".join(
        stopwords[i // 3 % len(stopwords)] if i % 3 == 0 else word
        for i, word in enumerate(words)
    )


STOPWORDS_BY_LANGUAGE = {
    "en": ["the", "of", "the", "and"],
    "de": ["der", "die", "der", "für"],
}


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (i, make_text_with_stopwords(i, 90, STOPWORDS_BY_LANGUAGE[lang]), lang)
        for i in range(40)
        for lang in STOPWORDS_BY_LANGUAGE
    ]
    noisy_rows = [
        (None, "$$$ WIN " * 500, "en"),
        (0, None, "en"),
        (0, "lonely", "xx"),
        (0, "text", None),
    ]
    return fit_language_profiles(make_language_docs_df(spark, rows + noisy_rows))


def test_jensen_shannon_distance_matches_known_values():
    p = np.array([[1, 0.0], [1, 0], [1, 0]])
    q = np.array([[1, 0], [0, 1], [0.5, 0.5]])
    assert jensen_shannon_distance(p, q) == pytest.approx([0, 1, 0.557923])


def test_base_metrics_match_expected_values(spark, references):
    distinct_words = [f"w{i:02d}" for i in range(50)]
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "é \U0001f600 <b>\x0b#\x1c": (3, 8, 3, 0, 0, True),
        "a\n \n \na\na\r\na": (4, 4, 0, 2, 4, True),
        "a b c x a b c y a b": (10, 10, 0, 0, 6, True),
        " ".join(distinct_words[:49]): (49, 147, 0, 0, 0, True),
        " ".join(distinct_words[:25] + ["zzz"] * 25): (50, 150, 0, 0, 25, False),
        " ".join(distinct_words[:24] + ["zzz"] * 26): (50, 150, 0, 0, 26, True),
    }
    result_df = evaluate_quality(
        make_language_docs_df(spark, [(1, text, "en") for text in cases]), references
    )
    assert {
        row.text: row[1:] for row in result_df.select("text", *BASE_COLUMNS).collect()
    } == cases


def test_rejects_divergent_texts_and_handles_edge_case_rows(spark, references):
    english, german = (
        make_text_with_stopwords("new", 200, stopwords)
        for stopwords in STOPWORDS_BY_LANGUAGE.values()
    )
    accepted = [
        (english, "en"),
        (english, "en"),
        (german, "en"),
        (german, None),
        (german, "xx"),
    ]
    accepted += [
        (make_text_with_stopwords("long", 200_000, STOPWORDS_BY_LANGUAGE["en"]), "en")
    ]
    rejected = [
        (english.upper(), "en"),
        (english.replace(" ", "### "), "en"),
        (make_text(0, 200), "en"),
    ]
    rejected += [
        (make_text(0, 200), "xx"),
        (english[:100], "en"),
        ("", "en"),
        (None, None),
    ]
    docs_df = add_clashing_columns(
        make_language_docs_df(spark, [(None, *row) for row in accepted + rejected]),
        "kept",
    )
    result = evaluate_quality(docs_df, references).collect()
    assert [row.kept for row in result] == [True] * len(accepted) + [False] * len(
        rejected
    )
    assert [row.nearest_lang for row in result[:5]] == ["en", "en", "de", "de", "de"]
    assert result[-3].char_distance is not None and result[-3].word_distance is None
    assert all(map(clashes_survive, result))

    empty_df = make_language_docs_df(spark, [])
    assert evaluate_quality(empty_df, references).collect() == []
    assert (
        evaluate_quality(docs_df, fit_language_profiles(empty_df))
        .where("kept = base_failed")
        .isEmpty()
    )


def test_rejects_low_quality_text_when_language_has_no_profile(spark, references):
    english = make_text_with_stopwords("new", 200, STOPWORDS_BY_LANGUAGE["en"])
    # The last two texts are deliberately corrupted to simulate low-quality documents.
    texts = [english, english.upper(), english.replace(" ", "### ")]
    langs = ["en", None, "xx", "engl"]
    docs_df = make_language_docs_df(
        spark, [(1, text, lang) for lang in langs for text in texts]
    )
    result = evaluate_quality(docs_df, references).drop("lang").collect()
    assert [row.kept for row in result] == [True, False, False] * len(langs)
    assert result == result[:3] * len(langs)


def test_base_metrics_match_brute_force(spark, medium_dir):
    def compute_metrics(text):
        words = text.encode().split()
        lines = [line for line in text.encode().split(b"\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeat_starts = [
            i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
        ]
        return (
            len(words),
            sum(len(word.decode()) for word in words),
            sum(char in "#*$%&|<>" for char in text),
            sum(line in lines[:i] for i, line in enumerate(lines)),
            len({start + offset for start in repeat_starts for offset in range(3)}),
        )

    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    result = (
        queries.quality_verdicts(spark, medium_dir)
        .select("doc_id", *BASE_COLUMNS[:5])
        .collect()
    )
    assert sorted(result) == sorted(
        (doc.doc_id, *compute_metrics(doc.text)) for doc in docs
    )


def test_query_agrees_with_quality_labels(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{dataset_dir}/labels.parquet")
    labeled_df = (
        queries.quality_verdicts(spark, dataset_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    counts = {
        row[:2]: row[2]
        for row in labeled_df.groupBy("quality", "kept").count().collect()
    }
    assert counts.get((1, False), 0) < 0.01 * counts[1, True]
    assert counts.get((0, True), 0) < 0.05 * counts[0, False]

import random
import re

import pytest

from ochava.llm import queries
from ochava.llm.licenses import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    WORD_PATTERN,
    scan_licenses,
)
from tests.llm.corpora import (
    documents,
    make_text,
    replace_random_words,
    add_clashing_columns,
)


def tokenize(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_template_matches(text, threshold):
    """Find matches by comparing every text block with every license template."""
    words = tokenize(text)
    stride = max(len(tokenize(template)) for template in LICENSE_TEMPLATES)
    tokenized_templates = [
        (set(tokenize(template)), label)
        for template, label in LICENSE_TEMPLATES.items()
    ]
    candidates = (
        (
            start,
            label,
            len(template_words.intersection(words[start : start + 2 * stride]))
            / len(template_words),
        )
        for start in range(0, len(words), stride)
        for template_words, label in tokenized_templates
    )
    return {
        (start, label, containment)
        for start, label, containment in candidates
        if containment >= threshold
    }


def summarize_phrases(text):
    words = tokenize(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", [0.9, 0.6])
def test_template_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    notices = list(LICENSE_TEMPLATES)
    # Deliberately corrupted license notices, plus random sequences of their words.
    texts = [
        f"{make_text(i, i % 47)} {replace_random_words(notices[i % len(notices)], i, i % 3)}\n{make_text(-i, i % 5)}"
        for i in range(200)
    ]
    texts += [
        " ".join(rng.choices(" ".join(notices).split(), k=150)) for _ in range(40)
    ]
    result = scan_licenses(
        documents(spark, enumerate(texts)), threshold=threshold
    ).collect()
    matches = {row.doc_id: set(map(tuple, row.matches)) for row in result}
    assert matches == {
        doc_id: brute_force_template_matches(text, threshold)
        for doc_id, text in enumerate(texts)
    }
    assert 60 < sum(map(bool, matches.values())) < len(texts)


def test_findings_match_expected_values(spark):
    no_findings = (0, None, None, "", "", 0.0)
    cases = [
        (None, None, (0, *no_findings)),
        (1, "cc éby, by cc; all rights", (6, *no_findings)),
        (
            1,
            "CC-BY cc_by. ALL rights\nreserved",
            (7, 3, 0, 4, "cc-by,reserved", "cc-by,reserved", 1.0),
        ),
        (2, "Released under\nthe MIT License.", (5, 0, None, None, "", "mit", 1.0)),
        (2, "Released under\nthe MIT License.", (5, 0, None, None, "", "mit", 1.0)),
        (
            3,
            "x " * 300_000 + "GNU Lesser General Public License",
            (300_005, 1, 300_002, 300_002, "gpl", "gpl,lgpl", 1.0),
        ),
    ]
    docs_df = add_clashing_columns(
        documents(spark, [case[:2] for case in cases]), "words", "labels", "serial"
    )
    actual = sorted((row[:8] for row in scan_licenses(docs_df).collect()), key=str)
    assert actual == sorted(
        ((doc_id, *expected) for doc_id, _, expected in cases), key=str
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    texts = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.license_findings(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        assert row[1:6] == summarize_phrases(texts[row.doc_id])
        labels = {
            label
            for _, label, _ in brute_force_template_matches(texts[row.doc_id], 0.9)
        }
        assert row.labels == ",".join(
            sorted(labels | set(row.base_labels.split(",")) - {""})
        )

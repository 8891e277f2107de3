import random
import re

import numpy as np
import pytest

from ochava.llm import queries
from ochava.llm.decontamination import LeakRule, find_leaks
from tests.llm.corpora import (
    clashes_survive,
    documents,
    make_text,
    add_clashing_columns,
)


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def brute_force_min_edits(item, text, rule):
    """Return the minimum edit distance within budget over all passages of ``item``, or None."""
    item, text = (
        np.array([*map(ord, s)])
        for s in (normalize_text(item).rstrip(), normalize_text(text))
    )
    if len(item) < rule.min_item_chars:
        return None
    # Track one row of the full edit distance matrix for each start offset in the item.
    costs = np.zeros((len(item), len(text) + 1), int)
    columns = np.arange(len(text) + 1)
    within_budget = []
    for length in range(1, len(item) + 1):
        item_chars = item[length - 1 :, None]
        prev_costs = costs[: len(item_chars)]
        costs = prev_costs + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:], prev_costs[:, :-1] + (text != item_chars)
        )
        costs = np.minimum.accumulate(costs - columns, 1) + columns
        budget = min(length * rule.edit_percent // 100, length // rule.q - 1)
        if length >= min(len(item), rule.passage_chars) and costs.min() <= budget:
            within_budget.append(costs.min())
    return min(within_budget, default=None)


def corrupt_text(text, seed, n_edits):
    """Apply ``n_edits`` random insertions, deletions or substitutions to ``text``."""
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos, (inserted, n_deleted) = rng.randrange(len(text)), rng.choice(
            [("Q", 0), ("", 1), ("Q", 1)]
        )
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@pytest.mark.parametrize(
    ("rule", "block_bytes"), [(LeakRule(), 1 << 20), (LeakRule(40, 15, 4, 20), 200)]
)
def test_leaks_match_brute_force(spark, rule, block_bytes):
    items = dict(
        enumerate(
            [
                make_text("a", 6),
                make_text("b", 13),
                make_text("c", 24),
                "ab " * 20,
                "Too short.",
            ]
        )
    )
    texts = [
        f"{make_text(i, i % 4)} {corrupt_text(items[i % 5], i, i // 5)}, {make_text(-i, i % 3)}"
        for i in range(110)
        if i // 5 < len(items[i % 5]) // 3
    ]
    texts += [
        items[1][:45],
        items[1][45:],
        items[2].upper().replace(" ", " \n- "),
        items[2][20:],
    ]
    # Synthetic corruption: excerpts with scattered edits, or with a gap that only fits the edit
    # budget of a long passage.
    texts += [
        corrupt_text(items[2][start : start + 45 + start % 30], start, start % 8)
        for start in range(90)
    ]
    context_chars = rule.passage_chars - 8
    texts += [
        items[2][:context_chars]
        + "0" * gap
        + items[2][context_chars + gap :][:context_chars]
        for gap in range(14)
    ]
    result_df = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark(spark, items.items()),
        rule,
        block_bytes,
    )
    leaks = {
        (row.doc_id, leak.item_id): leak.edits
        for row in result_df.collect()
        for leak in row.leaks
    }
    assert leaks == {
        (doc_id, item_id): edits
        for doc_id, text in enumerate(texts)
        for item_id, item in items.items()
        if (edits := brute_force_min_edits(item, text, rule)) is not None
    }
    assert 20 < len(leaks) < len(texts) and max(leaks.values()) == rule.max_edits


@pytest.mark.parametrize("length", [50, 75, 100])
def test_detects_excerpt_at_any_offset(spark, length):
    item = make_text("item", 50).replace(" ", "x")
    excerpts = [item[start : start + length] for start in range(len(item) - length + 1)]
    texts = [
        f"{make_text(i, 9)} {excerpt} {make_text(-i, 9)}"
        for i, excerpt in enumerate(excerpts)
    ]
    results = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, item)])
    ).collect()
    assert [[leak.edits for leak in row.leaks] for row in results] == [[0]] * len(texts)
    for row in results:
        assert excerpts[row.doc_id] in row.text[row.leaks[0].start : row.leaks[0].end]


def test_handles_edge_case_rows(spark):
    item = make_text("item", 40)
    long_text = make_text("long", 300_000) + " ¿…  "
    rows = [
        (None, item),
        (1, item),
        (1, item),
        (1, "other"),
        (2, None),
        (3, ""),
        (4, long_text + item),
    ]
    items_df = benchmark(
        spark, [(7, item), (7, item), (None, item), (8, None), (9, "")]
    )
    results = find_leaks(
        add_clashing_columns(documents(spark, rows), "leaks"), items_df
    ).collect()
    assert len(results) == len(rows) and all(map(clashes_survive, results))
    for row in results:
        assert row.contaminated == (item in (row.text or ""))
        matches = [
            (leak.item_id, row.text[leak.start : leak.end]) for leak in row.leaks
        ]
        assert matches == [(-1, item), (7, item)] * row.contaminated
    assert find_leaks(documents(spark, []), items_df).collect() == []
    assert (
        not find_leaks(documents(spark, rows[:1]), benchmark(spark, []))
        .first()
        .contaminated
    )


def test_rejects_rule_that_could_miss_leaks():
    with pytest.raises(ValueError, match="lower q"):
        LeakRule(edit_percent=20, q=8)


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir
):
    docs_df, items_df = (
        spark.read.parquet(f"{medium_dir}/{t}.parquet")
        for t in ("documents", "benchmark")
    )
    item_texts = [normalize_text(item.text).rstrip() for item in items_df.collect()]
    texts = {doc.doc_id: normalize_text(doc.text) for doc in docs_df.collect()}
    expected = {
        doc_id
        for doc_id, text in texts.items()
        if any(item_text in text for item_text in item_texts)
    }
    results = queries.benchmark_leaks(spark, medium_dir).collect()
    assert {row.doc_id for row in results if row.contaminated} == expected != set()
    assert len(results) == len(texts)

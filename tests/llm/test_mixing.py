from collections import Counter
from itertools import accumulate, cycle

import pytest

from ochava.llm import queries
from ochava.llm.mixing import mix_sources
from tests.llm.corpora import clashes_survive, make_text, add_clashing_columns


def make_source_docs_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string, source string")


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def compute_capped_targets(sizes, weights, budget, max_epochs):
    capped = set()
    while True:
        remaining_budget = budget - sum(max_epochs * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        if not (
            over_cap := {
                source
                for source in targets
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets | {source: max_epochs * sizes[source] for source in capped}
        capped |= over_cap


def assert_standard_mix(docs, allocations):
    doc_sizes = {doc.doc_id: len((doc.text or "").encode().split()) for doc in docs}
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        source_sizes[doc.source] += doc_sizes[doc.doc_id]
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        source_sizes,
        dict(zip(sorted_sources, cycle([5, 2, 1]))),
        1.5 * source_sizes.total(),
        2,
    )
    assert sorted(row.doc_id for row in allocations) == sorted(doc_sizes)
    for row in allocations:
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert (
        0
        <= 1.5 * source_sizes.total() - sampled_sizes.total()
        < max(doc_sizes.values())
    )
    for source in source_sizes:
        max_doc_size = max(row.size for row in allocations if row.source == source)
        assert abs(sampled_sizes[source] - targets[source]) <= max_doc_size


def test_sources_meet_redistributed_targets(spark):
    sources = ["hot"] * 5 + ["Zeta", "alpha", "é", "\U0001f600", "\uffee", "", None]
    rows = [
        (i, make_text(i, i % 17) if i % 50 else None, sources[i % 12])
        for i in range(900)
    ]
    docs_df = make_source_docs_df(spark, [*rows, (-1, "", "only empty texts")])
    allocations = queries.standard_mix(docs_df).shares().collect()
    assert_standard_mix(docs_df.collect(), allocations)
    assert sorted(
        queries.standard_mix(docs_df.repartition(5)).shares().collect()
    ) == sorted(allocations)


def test_every_stream_prefix_respects_source_weights(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    docs_df = make_source_docs_df(
        spark, [(i, make_text(i, 1 + i % 10), "abc"[i % 3]) for i in range(600)]
    )
    stream = (
        mix_sources(docs_df, make_weights_df(spark, {"a": 3.0, "b": 1.0}), 0.8, 2)
        .stream()
        .collect()
    )
    sizes = [len(row.text.split()) for row in stream]
    assert [row.offset for row in stream] == [0, *accumulate(sizes)][:-1]
    cumulative_a_sizes = accumulate(
        size * (row.source == "a") for row, size in zip(stream, sizes)
    )
    assert all(
        abs(a_size - 0.75 * total) <= 10
        for a_size, total in zip(cumulative_a_sizes, accumulate(sizes))
    )
    epochs = [row.epoch for row in stream if row.source == "a"]
    assert epochs == sorted(epochs) and epochs.count(0) == 200 < len(epochs)
    assert {row.source for row in stream} == {"a", "b"}


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b", None),
        (1, "c", "s"),
        (1, "c", "s"),
        (2, None, "s"),
        (3, "d " * 200_000, "s"),
    ]
    weights_df = make_weights_df(spark, {None: 1.0, "s": 1.0, "absent": 9.0})
    mix = mix_sources(
        add_clashing_columns(make_source_docs_df(spark, rows), "epoch", "weight"),
        weights_df,
        budget_share=5,
    )
    assert sorted(row.taken for row in mix.shares().collect()) == [0, 1, 1, 2, 200_000]
    stream = mix.stream().collect()
    assert Counter(row.doc_id for row in stream) == {None: 1, 1: 2, 3: 1}
    assert all(map(clashes_survive, stream))
    assert queries.standard_mix(make_source_docs_df(spark, [])).stream().collect() == []


def test_query_meets_source_targets(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    assert_standard_mix(docs, queries.source_mix(spark, medium_dir).collect())

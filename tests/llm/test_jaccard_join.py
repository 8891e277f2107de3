from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ochava.llm import queries
from ochava.llm.arrays import lengths_to_offsets
from ochava.llm.jaccard_join import find_near_duplicates
from ochava.llm.prefix_tree import PrefixTree
from tests.llm.corpora import (
    clashes_survive,
    documents,
    make_text,
    replace_random_words,
    add_clashing_columns,
)


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            node: low if label == high else label
            for node, label in component_ids.items()
        }
    return component_ids


def find_similar_pairs(token_sets, threshold):
    for (a, x), (b, y) in combinations(token_sets.items(), 2):
        if x and min(len(x), len(y)) >= float(threshold) * max(len(x), len(y)) - 1:
            overlap = len(x & y)
            if overlap and overlap >= threshold * (len(x) + len(y) - overlap):
                yield a, b


def brute_force_clusters(rows, n, threshold):
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    component_ids = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, Fraction(str(threshold)))
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.sampled_from(range(0, 200, 21)), min_size=1), min_size=1, max_size=12
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_links_match_brute_force(sets, threshold):
    sizes = np.array([len(tokens) for tokens in sets])
    tree = PrefixTree(
        np.concatenate([sorted(tokens) for tokens in sets]),
        lengths_to_offsets(sizes),
        sizes,
    )
    links = list(tree.links(threshold, np.arange(len(sets))))
    assert all(overlap == len(sets[a] & sets[b]) for a, b, overlap in links)
    expected = find_connected_components(
        range(len(sets)), find_similar_pairs(dict(enumerate(sets)), threshold)
    )
    assert (
        find_connected_components(range(len(sets)), [link[:2] for link in links])
        == expected
    )
    pairs = (
        sorted(link[:2]) for link in tree.links(threshold, np.arange(len(sets)), True)
    )
    assert sorted(map(tuple, pairs)) == list(
        find_similar_pairs(dict(enumerate(sets)), threshold)
    )


@pytest.mark.parametrize(
    ("n", "threshold", "chunk_shingles"), [(4, 0.85, 200_000), (5, 0.8, 500)]
)
def test_components_match_brute_force(spark, n, threshold, chunk_shingles):
    chain = [make_text("chain", 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1 + step % 4))
    texts = [
        None,
        "",
        " \t\n",
        "One two",
        "one  TWO\n",
        "two one",
        "É",
        "é",
        "x " * 50,
        "x " * 9,
    ]
    texts += chain + [
        replace_random_words(make_text("star", 120), i, i % 5) for i in range(80)
    ]
    texts += [f"{make_text('header', 40)} {make_text(i, i % 12)}" for i in range(40)]
    texts += [make_text("edge", size + n - 1) for size in (100, 85, 68, 53)]
    texts += [
        make_text("long", 30_000),
        replace_random_words(make_text("long", 30_000), 0, 300),
    ]
    rows = [(i * 7919 % 1009 - 500, text) for i, text in enumerate(texts)]

    result = find_near_duplicates(documents(spark, rows), n, threshold, chunk_shingles)
    actual = {
        row.doc_id: (row.n_shingles, row.component_id) for row in result.docs.collect()
    }
    assert actual == brute_force_clusters(rows, n, threshold)
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    for a, b, similarity in result.links.collect():
        assert (
            similarity
            == len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
            >= threshold
        )


def test_every_pair_mode_lists_and_counts_all_pairs(spark):
    rows = [
        (i, replace_random_words(make_text("star", 120), i, i % 4)) for i in range(60)
    ] + [(60, ""), (61, "a")]
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    expected_pairs = set(find_similar_pairs(shingle_sets, Fraction(4, 5)))

    result = find_near_duplicates(
        documents(spark, rows), every_pair=True, chunk_shingles=600
    )

    doc_rows = result.docs.collect()
    assert all(
        row.n_links == sum(row.doc_id in pair for pair in expected_pairs)
        for row in doc_rows
    )
    representative_ids = {row.same_set_id for row in doc_rows}
    actual_pairs = sorted(link[:2] for link in result.links.collect())
    assert actual_pairs == sorted(
        pair for pair in expected_pairs if representative_ids.issuperset(pair)
    )


def test_handles_edge_case_rows(spark):
    text = make_text("text", 40)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, "other"),
        (3, None),
        (4, None),
    ]
    result = find_near_duplicates(
        add_clashing_columns(documents(spark, rows), "component_id")
    ).docs.collect()
    actual = sorted(
        (row.doc_id or 0, row.n_shingles, row.component_id) for row in result
    )
    assert actual[:5] == [(0, 36, None), (1, 36, 1), (1, 36, 1), (2, 1, 2), (2, 36, 1)]
    assert actual[5:] == [(3, 0, 3), (4, 0, 4)]
    assert all(map(clashes_survive, result))
    assert find_near_duplicates(documents(spark, [])).docs.collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    rows = (
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.near_copy_components(spark, medium_dir).collect()
    actual = {row.doc_id: (row.n_shingles, row.component_id) for row in result}
    assert actual == brute_force_clusters(rows, 4, 0.85)

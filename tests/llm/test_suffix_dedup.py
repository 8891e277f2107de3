import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ochava.llm import queries
from ochava.llm.induced_sort import build_plcp_array, build_suffix_array
from ochava.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import (
    clashes_survive,
    documents,
    make_text,
    replace_random_words,
    add_clashing_columns,
)


def brute_force_dedup(rows, min_length):
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if data[i : i + min_length] in seen:
                removed_mask[i : i + min_length] = b"\1" * min_length
            seen.add(data[i : i + min_length])
        spans = [run.span() for run in re.finditer(b"\1+", removed_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
    return results


def extract_dedup_result(row):
    return [tuple(span) for span in row.removed_spans], bytes(row.kept_bytes)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5))
def test_suffix_and_plcp_arrays_match_brute_force(symbols, repeats):
    symbols = [*symbols * repeats, 0]
    text = np.array(symbols, np.uint16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    lcp_lengths = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_plcp_array(text, suffix_array)[suffix_array].tolist() == [
        0,
        *lcp_lengths,
    ]


@pytest.mark.parametrize(
    ("length", "shard_fragments"), [(100, 4_000), (100, 8), (12, 50)]
)
def test_deduplication_matches_brute_force(spark, length, shard_fragments):
    passage = make_text("passage", 60)
    line = make_text("line", 20)[:95]
    texts = [
        None,
        "",
        "short",
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "b" * 5_000,
        "ñé " * 400,
        "\0" * 150,
    ]
    texts += [f"{make_text(i, 30)} {passage} {make_text(-i, 30)}" for i in range(1, 20)]
    texts += [f"{make_text(i, 9)}{line}{make_text(-i, 9)}" for i in range(20, 150)]
    texts += [replace_random_words(make_text("base", 300), i, 4) for i in range(15)]
    texts += [
        passage,
        passage,
        passage[:200],
        passage[200:],
        make_text("long", 20_000) * 2,
    ]
    rows = [(i * 7919 % 1009 - 500, text) for i, text in enumerate(texts)]
    result_df = remove_repeated_passages(
        documents(spark, rows), length, shard_fragments=shard_fragments
    )
    assert {
        row.doc_id: extract_dedup_result(row) for row in result_df.collect()
    } == brute_force_dedup(rows, length)


def test_handles_edge_case_rows(spark):
    text = make_text("text", 40)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, "other"), (3, None)]
    single_partition_df = add_clashing_columns(
        documents(spark, rows), "kept_bytes"
    ).coalesce(1)
    result = remove_repeated_passages(single_partition_df).collect()
    actual = sorted((row.doc_id or 0, row.kept_bytes.decode()) for row in result)
    assert actual == [(0, text), (1, text), (1, text), (2, ""), (2, "other"), (3, "")]
    assert all(map(clashes_survive, result))
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_whole_characters_mode_preserves_valid_utf8(spark):
    # The leading characters differ in only one of their two UTF-8 bytes, as do the trailing ones.
    rows = [(1, f"é{'x' * 50}{'y' * 50}é"), (2, f"ũ{'x' * 50}{'y' * 50}ñ")]
    result_df = remove_repeated_passages(documents(spark, rows), whole_characters=True)
    assert result_df.where("doc_id = 2").first().kept_bytes.decode() == "ũñ"


def test_query_matches_brute_force(spark, medium_dir):
    rows = (
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: (
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_dedup(rows, 100).items()
    }
    result = queries.repeated_passages(spark, medium_dir).collect()
    assert {
        row.doc_id: (row.n_removed, row.n_spans, row.kept_sha256) for row in result
    } == expected

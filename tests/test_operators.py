"""Compare the generic DataFrame operators with plain Python reference results."""

import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ochava.operators import profiling
from ochava.operators.components import connected_components
from ochava.operators.quantiles import (
    exact_quantiles,
    overlapping_medians,
    running_totals,
)
from ochava.operators.trimming import trim_by_group_percentile
from ochava.operators.upsert import upsert_newer
from tests.builders import collect_sorted_column, make_df
from tests.comparison import assert_same_rows


def _percentile(values: list[Decimal], probability: float) -> Decimal:
    sorted_values = sorted(values)
    position = Decimal(str(probability)) * (len(values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return low + (high - low) * (position % 1)


@pytest.mark.parametrize("rescan", [False, True])
def test_quantiles_are_exact(spark, rescan):
    rng = random.Random(1)
    cents = {
        "wide": [rng.randint(-(10**14), 10**14) for _ in range(300)],
        "one bin": [10**9 + rng.randint(0, 50) for _ in range(301)],
        "hot value": [777] * 500 + list(range(-100, 1000, 7)),
        "single": [5],
        None: [1, 2],
    }
    groups = {
        name: [Decimal(n).scaleb(-2) for n in values] for name, values in cents.items()
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {
        "least": 0,
        "rare": 0.001,
        "low": 0.05,
        "middle": 0.5,
        "high": 0.95,
        "most": 1,
    }

    df = make_df(spark, [*rows, ("all null", None)], "name string, value decimal(15,2)")
    result = exact_quantiles(df, "value", ["name"], probabilities, rescan).drop(
        "value_sum"
    )

    assert {row[0]: tuple(row[1:]) for row in result.collect()} == {
        name: (len(values), *(_percentile(values, p) for p in probabilities.values()))
        for name, values in groups.items()
    }


def test_quantiles_without_grouping_columns(spark):
    result = exact_quantiles(spark.range(1, 5), "id", [], {"median": 0.5}).collect()
    assert result == [(4, 10.0, 2.5)]


def test_overlapping_medians_count_a_row_in_each_of_its_groups(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 20), rng.lognormvariate(0, 1)) for _ in range(400)]
    windows = defaultdict(list)
    for day, value in rows:
        for last_day in range(day, day + 3):
            windows[last_day].append(value)

    groups = F.expr(
        "transform(sequence(day, day + 2), d -> named_struct('last_day', d))"
    )
    result = overlapping_medians(
        make_df(spark, rows, "day int, x double"), "x", ["day"], groups
    )

    expected = [
        (day, len(xs), sum(xs), statistics.median(xs)) for day, xs in windows.items()
    ]
    assert_same_rows(result.collect(), expected)


def test_running_totals_accumulate_across_bins_and_include_ties(spark):
    rows = [(None, x, 1) for x in (-5, 0, 1000, 1000, 1001, 10**6)] + [("other", 3, 9)]
    df = make_df(spark, rows, "name string, x int, n int")
    result = running_totals(df, ["name"], "x", ["n"]).where("name IS NULL").orderBy("x")
    assert result.select("n", "n_total").collect() == [
        (n, 6) for n in (1, 2, 4, 4, 5, 6)
    ]


def test_trimming_bounds_are_inclusive(spark):
    rows = [("many", float(n)) for n in range(1, 102)] + [("many", None), (None, 1.0)]
    rows += [("pair", 10.0), ("pair", 20.0), ("single", 500.0)]
    df = make_df(spark, rows, "name string, x double")
    trimmed_df = trim_by_group_percentile(df, "x", ["name"], (0.05, 0.95))
    assert collect_sorted_column(trimmed_df, "x") == [*range(6, 97), 500]


def test_upsert_replaces_entire_row_only_when_source_is_newer(spark):
    versions = {"a": 1, "b": 2, "c": 3, "d": None, "e": 1}
    target = [(n, key, versions[key], "old") for n, key in enumerate(versions)]
    source = [
        ("a", 2, None),
        ("b", 2, "new"),
        ("c", 2, "new"),
        ("d", 2, "new"),
        ("f", 2, "new"),
    ]
    target = make_df(spark, target, "id int, key string, version int, note string")
    source = make_df(spark, source, "key string, version int, note string")

    def merge_into(df):
        unchanged, changed, _ = upsert_newer(df, source, ["key"], "version")
        return unchanged.unionByName(changed)

    merged = merge_into(target)

    assert merged.orderBy("key").collect() == [
        (0, "a", 2, None),
        (1, "b", 2, "old"),
        (2, "c", 3, "old"),
        (3, "d", 2, "new"),
        (4, "e", 1, "old"),
        (None, "f", 2, "new"),
    ]
    assert_same_rows(merge_into(merged).collect(), merged.collect())


@pytest.mark.parametrize("chunk_links", [3, 10_000], ids=["many passes", "one pass"])
def test_connected_components_of_chain_star_and_cycle_graphs(spark, chunk_links):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = [*chain, *star, *cycle, (3000, 3000), (3001, None)]
    random.Random(3).shuffle(edges)

    components = connected_components(
        make_df(spark, edges, "x int, y int"), chunk_links
    )

    nodes_by_component = defaultdict(list)
    for node, component in components.collect():
        nodes_by_component[component].append(node)

    expected = [range(301), range(1000, 1200), range(2000, 2003)]
    assert sorted(map(sorted, nodes_by_component.values())) == list(map(list, expected))


def test_profiling_counts_duplicate_keys(spark):
    df = make_df(spark, [(key,) for key in [*"bbcccd", None, None]], "key string")
    assert profiling.duplicate_summary(df, ["key"]).collect() == [(3, 7, 4)]
    assert profiling.duplicate_summary(df.distinct(), ["key"]).collect() == [
        (0, None, None)
    ]
    assert profiling.top_duplicates(df, ["key"], 2).collect() == [("c", 3), ("b", 2)]

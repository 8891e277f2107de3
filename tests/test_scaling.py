"""Tests for query plan scalability and for code paths that only run on large inputs."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava import CleaningRules
from ochava.cleaning import queries as cleaning
from ochava.learning import queries as learning
from ochava.market import queries as market
from ochava.market.comparables import comparable_valuation
from ochava.matching import queries as matching
from ochava.matching.near_duplicates import near_duplicates
from ochava.operators import lookup
from ochava.operators.upsert import upsert_newer
from ochava.plans import queries as plans
from ochava.plans.silver import (
    LISTING_KEY,
    build_silver,
    prepare_listings,
    priced_listings,
)
from ochava.quality import queries as quality
from ochava.quality.quarantine import rejected_rows
from ochava.sources.extracts import read_bronze, read_silver
from ochava.sources.scratch import materialize
from ochava.streaming.state import KeyedTable
from tests.builders import SETTINGS, collect_sorted_column, make_df, silver_rows
from tests.comparison import assert_matches_sql
from tests.sql_twins import SQL_EQUIVALENTS

LARGE_DATA_CONF = {
    lookup.MAX_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def executed_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def get_executed_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


def get_shuffled_columns(df: DataFrame, capsys) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def test_silver_scans_twice_and_deduplicates_before_shuffle(
    spark, small_dir, executed_plan
):
    plan = executed_plan(
        build_silver(read_bronze(spark, small_dir), CleaningRules(), SETTINGS)
    )
    assert plan.count("FileScan") == plan.count("StringStartsWith(url,https)") == 2
    assert re.search(r"WindowGroupLimit .* 1, Partial", plan)
    assert not re.search(
        "ubicacion|percentile|Python|NestedLoop|Cartesian|SinglePartition", plan
    )


def test_price_filter_parses_price_once(spark, small_dir, executed_plan):
    prices = priced_listings(read_bronze(spark, small_dir), SETTINGS).select(
        "precio_usd"
    )
    assert executed_plan(prices).count("RLIKE") == 1


def test_dashboard_date_filters_are_pushed_down_to_fact_scan(
    spark, small_dir, executed_plan
):
    plan = executed_plan(plans.dashboard_filtered_kpis(spark, small_dir))
    assert (
        "GreaterThanOrEqual(fecha_id,20250701), LessThanOrEqual(fecha_id,20251231)"
        in plan
    )
    assert "SortMergeJoin" not in plan and "url" not in plan


def test_small_upsert_does_not_shuffle_target(spark, small_dir, executed_plan):
    target = read_silver(spark, small_dir)
    source = target.limit(5).withColumn("fecha_publicacion", F.current_date())
    unchanged, changed, _ = upsert_newer(
        target, source, LISTING_KEY, "fecha_publicacion"
    )
    assert "partitioning" not in executed_plan(unchanged)
    assert (unchanged.count(), changed.count()) == (target.count() - 5, 5)


def test_upsert_deduplicates_matched_target_keys(spark):
    schema = "key string, version int"
    target = materialize(
        make_df(spark, [("a", 1), ("a", 2), ("b", 1), ("b", 9)], schema)
    )
    merged = upsert_newer(
        target, make_df(spark, [("a", 5), ("b", 5)], schema), ["key"], "version"
    )
    assert sorted(merged.unchanged.union(merged.changed).collect()) == [
        ("a", 5),
        ("b", 9),
    ]


def test_market_view_shuffles_only_prices_in_median_bins(spark, small_dir, capsys):
    shuffles = get_shuffled_columns(plans.view_market_by_zone(spark, small_dir), capsys)
    assert {
        "below_bin" in columns for columns in shuffles if "precio_usd" in columns
    } == {True}


def test_invalid_rows_are_quarantined_without_shuffle(
    spark, small_dir, configure, executed_plan
):
    configure(LARGE_DATA_CONF)
    plan = executed_plan(
        rejected_rows(read_bronze(spark, small_dir), CleaningRules(), SETTINGS)
    )
    failures_plan, duplicates_plan = plan.split("LeftAnti")
    assert "FileScan" in failures_plan and "hashpartitioning" not in failures_plan
    assert "StringStartsWith(url,https)" in duplicates_plan


def test_address_text_is_shuffled_once_not_per_feature(
    spark, small_dir, configure, capsys
):
    configure(LARGE_DATA_CONF)
    shuffles = get_shuffled_columns(learning.learned_district(spark, small_dir), capsys)
    assert [columns for columns in shuffles if {"clue", "address"} <= columns] == [
        {"clue", "address"}
    ]
    assert sum("ubicacion" in columns for columns in shuffles) == 1


def test_micro_batch_does_not_shuffle_stored_state(
    spark, tmp_path, configure, executed_plan
):
    configure(LARGE_DATA_CONF)
    state = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, note string")
    state.upsert(spark.range(1000).withColumn("note", F.lit("old")), 0)
    state.upsert(spark.range(2).withColumn("note", F.lit("new")), 1)

    configure({"spark.sql.shuffle.partitions": 11})
    reopened = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, note string")
    matched_df = reopened.read(materialize(spark.range(1, 3)), F.col("id") == 999)

    assert collect_sorted_column(matched_df, "note") == ["new", "old", "old"]
    snapshot_subplan = (
        executed_plan(matched_df).split("Bucketed: true")[0].rsplit("LeftOuter", 1)[1]
    )
    assert "ochava_buckets" in snapshot_subplan and "Exchange" not in snapshot_subplan


def test_lookup_is_broadcast_only_within_size_limits(spark, configure, executed_plan):
    def is_broadcast(lookup_df: DataFrame) -> bool:
        return "Broadcast" in executed_plan(
            spark.range(1, 5).join(lookup.as_lookup(lookup_df), "id")
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert is_broadcast(spark.range(1000))
    assert not is_broadcast(spark.range(lookup.MAX_ROWS + 1))
    configure({lookup.MAX_BYTES_SETTING: 100})
    assert not is_broadcast(spark.range(1000))


def test_large_lookup_uses_skew_join_for_hot_key(spark, configure, executed_plan):
    configure(
        LARGE_DATA_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.expr("if(id % 3 > 0, 0, id)")
    )
    joined = skewed_df.join(lookup.as_lookup(skewed_df.groupBy("key").count()), "key")
    assert "skew=true" in executed_plan(joined)


@pytest.mark.parametrize(
    "query",
    [
        plans.gold_incremental_load,
        plans.view_market_by_zone,
        quality.silver_reject_quarantine,
        quality.delivery_price_drift,
        cleaning.prices_at_daily_rate,
        cleaning.impute_missing_attributes,
        market.market_rolling_price,
        market.market_feature_premium,
        matching.property_clusters,
        matching.near_duplicate_listings,
    ],
)
def test_results_match_reference_sql_without_broadcast_joins(
    spark, awkward_dir, configure, query
):
    configure(LARGE_DATA_CONF)
    assert_matches_sql(query(spark, awkward_dir), SQL_EQUIVALENTS[query], awkward_dir)


@pytest.mark.parametrize(
    "extracts, tile_rows", [("awkward_dir", 3), ("medium_dir", 40)]
)
def test_valuations_do_not_depend_on_the_tile_size(spark, request, extracts, tile_rows):
    extracts_dir = request.getfixturevalue(extracts)
    valuations = comparable_valuation(
        read_silver(spark, extracts_dir), tile_rows=tile_rows
    )
    assert_matches_sql(
        valuations, SQL_EQUIVALENTS[market.comparable_valuation], extracts_dir
    )


@pytest.mark.parametrize("tile_rows, shuffles_per_listing", [(900, 1), (300, 2)])
def test_valuation_reshuffles_only_listings_before_a_tile_boundary(
    spark, capsys, tile_rows, shuffles_per_listing
):
    rows = [
        {"fecha_publicacion": date(2025, 1, 1) + timedelta(n // 7)} for n in range(900)
    ]
    valuations = comparable_valuation(silver_rows(spark, *rows), tile_rows=tile_rows)
    valuations.collect()
    valuations.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert (
        len(rows)
        <= sum(map(float, shuffle_row_counts))
        <= shuffles_per_listing * len(rows)
    )


def test_near_duplicates_do_not_depend_on_the_shard_size(spark, medium_dir):
    pairs = near_duplicates(
        prepare_listings(read_bronze(spark, medium_dir), SETTINGS), shard_ads=1
    )
    assert_matches_sql(
        pairs, SQL_EQUIVALENTS[matching.near_duplicate_listings], medium_dir
    )


def test_listings_at_unskewed_addresses_are_paired_in_one_shuffle(
    spark, medium_dir, executed_plan
):
    plan = executed_plan(matching.near_duplicate_listings(spark, medium_dir))
    assert plan.count("- Exchange") == plan.count("- ReusedExchange") == 1

"""Tests that compare approximate aggregations with exact results."""

from collections import Counter

import pandas as pd
import pytest

from ochava.estimates import queries
from ochava.operators import sketches
from ochava.plans.duckdb_sql import (
    MARKET_LISTINGS_SQL,
    PREPARED_LISTINGS_SQL,
    ZONE_JOIN_SQL,
)
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def extracts(request) -> str:
    return request.getfixturevalue(request.param)


def _table(sql: str, extracts_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, extracts_dir)
    return pd.DataFrame(rows, columns=columns)


def _assert_rank(
    estimate: float, values: pd.Series, probability: float, error: float
) -> None:
    values = values.dropna().astype(float)
    assert (values < estimate).sum() <= (probability + error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - error) * len(values) - 1


def _filter_by_labels(df: pd.DataFrame, **labels) -> pd.DataFrame:
    for column, label in labels.items():
        df = df if label is None else df[df[column] == label]
    return df


def test_outlier_bounds(spark, extracts):
    listings_df = _table(PREPARED_LISTINGS_SQL, extracts)
    positive_area_df = listings_df[listings_df.m2_totales.astype(float) > 0]
    bounds = queries.approx_outlier_bounds(spark, extracts).collect()
    assert len(bounds) == 2
    for operation, *estimates in bounds:
        prices = _filter_by_labels(listings_df, tipo_operacion=operation).precio_usd
        populations = (
            [prices] * 2
            + [positive_area_df.m2_totales] * 2
            + [positive_area_df.m2_cubiertos] * 2
        )
        for case in zip(estimates, populations, [0.05, 0.95, *[0.001, 0.999] * 2]):
            _assert_rank(*case, error=0.0002)


def test_market_quartiles(spark, extracts):
    listings_df = _table(MARKET_LISTINGS_SQL, extracts)
    rows = queries.approx_market_quantiles(spark, extracts).collect()
    assert sum(row.listings for row in rows) == 3 * len(listings_df)
    for operation, region, district, count, *quartiles in rows:
        group_df = _filter_by_labels(
            listings_df, tipo_operacion=operation, region=region, partido=district
        )
        assert count == len(group_df)
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            _assert_rank(estimate, group_df.precio_usd, probability, error=0.01)


def test_distinct_listings(spark, extracts):
    month = "strftime(ingestion_timestamp, '%Y-%m') AS anio_mes"
    sql = f"SELECT url, region, {month} FROM properties_bronze {ZONE_JOIN_SQL}"
    observations_df = _table(sql, extracts).dropna(subset="url")
    rows = queries.approx_distinct_listings(spark, extracts).collect()
    assert sum(row.row_count for row in rows) == 4 * len(observations_df)
    for region, month, row_count, estimate in rows:
        urls = _filter_by_labels(observations_df, region=region, anio_mes=month).url
        assert row_count == len(urls)
        assert estimate == pytest.approx(urls.nunique(), rel=0.05, abs=2)


def test_column_cardinality(spark, extracts):
    bronze_df = _table("SELECT * FROM properties_bronze", extracts)
    rows = queries.approx_column_cardinality(spark, extracts).collect()
    assert [row.column_name for row in rows] == list(bronze_df.columns)
    for column, non_null_count, estimate in rows:
        assert estimate <= non_null_count == bronze_df[column].count()
        assert estimate == pytest.approx(bronze_df[column].nunique(), rel=0.05, abs=2)


def test_frequent_values(spark, extracts):
    bronze_df = _table("SELECT url, zona, calle FROM properties_bronze", extracts)
    exact_counts = Counter(
        (column, value) for column in bronze_df for value in bronze_df[column].dropna()
    )
    estimates = {
        row[:2]: row[2]
        for row in queries.approx_frequent_values(spark, extracts).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(bronze_df)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * len(bronze_df)
        assert estimate == pytest.approx(exact_counts[key], abs=0.001 * len(bronze_df))


def test_detects_heavy_hitters_in_high_cardinality_column(spark):
    df = spark.range(0, 1_000_000, 1, 16).selectExpr(
        "CASE WHEN id % 1000 < 5 THEN 'just enough' WHEN id % 1000 < 8 THEN 'too few'"
        " WHEN id % 1000 > 400 THEN string(id) END AS text"
    )
    ((_, value, estimate),) = sketches.heavy_hitters(df, ["text"], 0.005).collect()
    assert value == "just enough" and estimate == pytest.approx(5000, abs=500)


def test_sketches_merge_consistently_across_salt_bucket_counts(spark, monkeypatch):
    df = spark.range(0, 90_000, 1, 12).selectExpr(
        "string(if(id % 3 = 0, -1, id % 3000)) AS text", "string(null) AS missing"
    )
    for n_buckets in (1, 5):
        monkeypatch.setattr(sketches, "_BRANCHES", n_buckets)
        assert sketches.group_with_salt(df).count().count() == n_buckets
        assert list(map(tuple, sketches.column_cardinality(df).collect())) == [
            ("text", 90_000, pytest.approx(2001, rel=0.03)),
            ("missing", 0, 0),
        ]
        (heavy_hitter,) = sketches.heavy_hitters(df, df.columns, 0.1).collect()
        assert tuple(heavy_hitter) == ("text", "-1", pytest.approx(30_000, abs=900))


def test_sketches_handle_empty_input(spark):
    empty_df = spark.createDataFrame([], "text string")
    assert sketches.column_cardinality(empty_df).collect() == [("text", 0, 0)]
    assert sketches.heavy_hitters(empty_df, ["text"], 0.1).collect() == []

"""Tests for sort order, view names and rounded thresholds, which row comparisons do not cover."""

import pytest
from pyspark.sql import functions as F

from ochava.exploration import queries, reports


@pytest.mark.parametrize(
    "query, key",
    [
        (queries.eda_null_profile, lambda row: -row.pct_nulls),
        (queries.eda_category_distribution, lambda row: (row.column_name, -row.total)),
        (queries.eda_rooms_distribution, lambda row: -row.total_ambiente),
        (queries.eda_price_summary, lambda row: (row.moneda, row.tipo_de_operacion)),
        (queries.eda_top_duplicates, lambda row: (-row.repetidos, row.precio)),
    ],
)
def test_reports_are_sorted(spark, small_dir, query, key):
    rows = query(spark, small_dir).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=key)


def test_stages_can_be_queried_by_name(spark, small_dir):
    queries.eda_clean_listings(spark, small_dir)
    for _, stage, row_count in queries.eda_stage_counts(spark, small_dir).collect():
        assert spark.table(f"eda_{stage}").count() == row_count


def test_null_handling_recommendations_use_rounded_percentage(spark):
    null_counts = {"rare": 1, "few": 5, "half": 50_004, "most": 50_005}
    columns = (
        F.when(F.col("id") >= count, 1).alias(name)
        for name, count in null_counts.items()
    )
    recommendations_df = reports.recommend_null_handling(
        spark.range(100_000).select(*columns)
    )
    assert recommendations_df.select(
        "column_name", "pct_nulls", "action_flag"
    ).collect() == [
        ("most", 50.01, "Descartar o Imputar en Silver (>50% null)"),
        ("half", 50.0, "Imputar o Filtrar"),
        ("few", 0.01, "Imputar o Filtrar"),
        ("rare", 0.0, "Limpia / Clave"),
    ]

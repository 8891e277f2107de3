"""Test named queries on typical, edge-case and empty extracts, against reference SQL if available."""

import pytest

from ochava.catalogue import get_named_queries
from ochava.plans import duckdb_sql, queries
from tests.builders import collect_sorted_column
from tests.comparison import assert_matches_sql
from tests.sql_twins import SQL_EQUIVALENTS


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def extracts(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_reference_sql(spark, extracts, query):
    assert_matches_sql(query(spark, extracts), SQL_EQUIVALENTS[query], extracts)


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(queries.silver_load, duckdb_sql.CLEANED_LISTINGS_SQL, id="load"),
        pytest.param(
            queries.silver_upsert, duckdb_sql.MERGED_LISTINGS_SQL, id="upsert"
        ),
    ],
)
def test_silver_matches_reference_sql_and_has_unique_positive_ids(
    spark, extracts, query, sql
):
    silver = query(spark, extracts)
    assert_matches_sql(silver.drop("propiedad_id"), sql, extracts)
    ids = collect_sorted_column(silver, "propiedad_id")
    assert len(set(ids)) == len(ids) and all(listing_id > 0 for listing_id in ids)


@pytest.mark.parametrize(
    "query", [q for q in get_named_queries().values() if q not in SQL_EQUIVALENTS]
)
def test_query_without_reference_sql_handles_edge_case_and_empty_input(
    spark, awkward_dir, empty_dir, query
):
    edge_case_result = query(spark, awkward_dir)
    empty_result = query(spark, empty_dir)
    assert edge_case_result.dtypes == empty_result.dtypes
    assert edge_case_result.collect()
    assert len(empty_result.collect()) == (
        25 if query.__name__ == "approx_column_cardinality" else 0
    )

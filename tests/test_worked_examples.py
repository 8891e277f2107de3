"""Tests for named queries using small synthetic datasets and hand-computed expected results."""

import math
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ochava.catalogue import get_named_queries
from ochava.sources.extracts import MAX_RULES_SETTING
from tests.builders import (
    BRONZE_SCHEMA,
    CLEAN_LISTING,
    RAW_LISTING,
    SILVER_SCHEMA,
    make_arrow_table,
)
from tests.comparison import assert_same_rows

AD = "https://ads.example/1"
OTHER_AD = "https://ads.example/2"
NORTH = "gba zona norte"
RULES = [(1, "partido", "%tigre%", "tigre"), (2, "region", "%norte%", NORTH)]
RENT = {"tipo_operacion": "alquiler"}
SCHEMAS = {
    "properties_bronze": BRONZE_SCHEMA,
    "propiedades": SILVER_SCHEMA,
    "zone_rules": "match_order long, target_column string, zone_pattern string, zone_label string",
    "fx_rates": "rate_date date, published_at timestamp_ntz, ars_per_usd decimal(15,2)",
    "estado_synonyms": "spelling string, estado string",
}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on listings given as overrides of a default row."""

    def run_query(name, bronze=(), silver=(), rules=RULES, quotes=()):
        silver_listings = [
            CLEAN_LISTING
            | {"propiedad_id": n, "url": f"https://ads.example/{n}"}
            | overrides
            for n, overrides in enumerate(silver, 1)
        ]
        tables = (
            [RAW_LISTING | overrides for overrides in bronze],
            silver_listings,
            rules,
            quotes,
            [],
        )
        for (table, schema), rows in zip(SCHEMAS.items(), tables):
            pq.write_table(
                make_arrow_table(rows, schema), tmp_path / f"{table}.parquet"
            )
        return get_named_queries()[name](spark, str(tmp_path)).collect()

    return run_query


def day(offset_days: int) -> date:
    return date(2026, 1, 1) + timedelta(offset_days)


def delivery_timestamp(offset_days: float) -> datetime:
    return RAW_LISTING["ingestion_timestamp"] + timedelta(offset_days)


def make_dated_listing(
    year: int, month: int, day_of_month: int, price_m2: float, **overrides
) -> dict:
    return {
        "fecha_publicacion": date(year, month, day_of_month),
        "precio_por_m2": price_m2,
        **overrides,
    }


def test_reverted_price_starts_new_version(answer):
    observations = [(0, "100"), (5, "100"), (9, "120"), (9, "90"), (40, "100")]
    rows = answer(
        "listing_price_history",
        [{"fecha": str(day(n)), "precio": p} for n, p in observations],
    )
    assert sorted(rows) == [
        (AD, 1, 100, None, day(0), day(9), 2),
        (AD, 2, 90, 100, day(9), day(40), 1),
        (AD, 3, 100, 90, day(40), None, 1),
    ]


def test_thirty_day_gap_does_not_end_market_spell(answer):
    rows = answer(
        "listing_market_spells", [{"fecha": str(day(n))} for n in (0, 30, 30, 61)]
    )
    assert sorted(rows) == [
        (AD, 1, day(0), day(30), 31, 2, None),
        (AD, 2, day(61), day(61), 1, 1, 31),
    ]


def test_ongoing_market_spell_is_right_censored(answer):
    # The only delivery is on day 67, so the spell last observed on day 37 may still be ongoing.
    days_by_listing = {"a": [0], "b": [0, 9], "c": [33, 37], "d": [27, 36]}
    bronze = [
        {"url": f"https:{listing}", "fecha": str(day(n))}
        for listing in days_by_listing
        for n in days_by_listing[listing]
    ]
    rows = answer("time_on_market_curve", bronze)
    assert sorted(row[2:] for row in rows) == [
        (1, 4, 1, 0.75),
        (5, 3, 0, 0.75),
        (10, 2, 2, 0),
    ]


def test_listing_stays_active_thirty_days_and_reenters_only_after_gap(answer):
    rows = answer("active_supply_by_day", [{"fecha": str(day(n))} for n in (0, 30, 61)])
    active_days = [*range(60), *range(61, 91)]
    assert sorted(rows) == [
        (day(n), NORTH, "venta", 1, int(n in (0, 61))) for n in active_days
    ]


def test_gap_of_exactly_four_weeks_emits_no_lifecycle_event(answer):
    rows = answer(
        "stream_listing_lifecycle",
        [{"ingestion_timestamp": delivery_timestamp(n)} for n in (0, 28, 56.5)],
    )
    assert sorted(rows) == [
        (AD, delivery_timestamp(0), "listed"),
        (AD, delivery_timestamp(56), "delisted"),
        (AD, delivery_timestamp(56.5), "relisted"),
    ]


def test_rows_older_than_seven_days_count_as_late(answer):
    first_delivery = [
        {"fecha": "2026-03-02"},
        {"fecha": "2026-03-01"},
        {"fecha": "ayer", "moneda": "EUR"},
    ]
    redelivered_row = first_delivery[0] | {"ingestion_timestamp": delivery_timestamp(7)}
    rows = answer(
        "delivery_quality_trend",
        [
            *first_delivery,
            redelivered_row,
            redelivered_row | {"source_file": "b", "_rescued_data": "x"},
        ],
    )
    assert sorted(rows) == [
        (delivery_timestamp(0), 1, 3, 0, 2, 1, 1, 0),
        (delivery_timestamp(7), 2, 2, 1, 2, 0, 2, 2),
    ]


def test_price_drift_groups_tied_prices(answer):
    prices = {0: "1223", 7: "22", 21: "5"}
    bronze = [
        {"ingestion_timestamp": delivery_timestamp(n), "precio": p}
        for n in prices
        for p in prices[n]
    ]
    assert sorted(answer("delivery_price_drift", bronze)) == [
        ("venta", delivery_timestamp(0), 4, None, None),
        ("venta", delivery_timestamp(7), 2, delivery_timestamp(0), 0.25),
        ("venta", delivery_timestamp(21), 1, delivery_timestamp(7), 1.0),
    ]


def test_monthly_trend_ratio_is_null_when_comparison_month_is_missing(answer):
    silver = [
        make_dated_listing(2024, 3, 1, 100),
        make_dated_listing(2024, 12, 31, 100),
        make_dated_listing(2024, 12, 1, 300),
    ]
    rows = answer(
        "market_monthly_trend",
        silver=[
            *silver,
            make_dated_listing(2025, 1, 1, 50),
            make_dated_listing(2025, 3, 1, 400),
        ],
    )
    assert sorted(row[2:] for row in rows) == [
        ("2024-03", 1, 100, None, None),
        ("2024-12", 2, 200, None, None),
        ("2025-01", 1, 50, 0.25, None),
        ("2025-03", 1, 400, None, 4),
    ]


def test_geo_rollup_computes_median_per_level(answer):
    capital = {
        "region": "capital federal",
        "partido": "centro",
        "precio_por_m2": None,
        "url": AD,
    }
    silver = [{"precio_usd": 10}, {"precio_usd": 20}, capital | {"precio_usd": 90}]
    assert {row[1:] for row in answer("market_geo_rollup", silver=silver)} == {
        ("partido", "GBA", NORTH, "tigre", 2, 2, 15, 2000),
        ("region", "GBA", NORTH, None, 2, 2, 15, 2000),
        ("ciudad", "GBA", None, None, 2, 2, 15, 2000),
        ("partido", "CABA", "capital federal", "centro", 1, 1, 90, None),
        ("region", "CABA", "capital federal", None, 1, 1, 90, None),
        ("ciudad", "CABA", None, None, 1, 1, 90, None),
        ("total", None, None, None, 3, 2, 20, 2000),
    }


def test_histogram_bucket_lower_bound_is_inclusive(answer):
    silver = [
        {"precio_usd": 9999.99},
        *(RENT | {"precio_usd": p} for p in (49.99, 50, 99.99, 200)),
    ]
    assert sorted(
        row[1:] for row in answer("market_price_histogram", silver=silver)
    ) == [
        ("alquiler", 0, 1, 0.25, 0.25),
        ("alquiler", 50, 2, 0.5, 0.75),
        ("alquiler", 200, 1, 0.25, 1),
        ("venta", 0, 1, 1, 1),
    ]


def test_tied_districts_share_rank_and_previous_rank_is_null_after_gap(answer):
    silver = [
        make_dated_listing(2024, 9, 30, 9, partido="c"),
        make_dated_listing(2024, 12, 31, 1, partido="a"),
    ]
    silver += [
        make_dated_listing(2025, 1, 1, price, partido=district)
        for district, price in zip("abc", (5, 5, 4))
    ]
    assert sorted(
        row[1:] for row in answer("market_district_ranking", silver=silver)
    ) == [
        (2024, 3, "c", 1, 9, 1, None),
        (2024, 4, "a", 1, 1, 1, None),
        (2025, 1, "a", 1, 5, 1, 1),
        (2025, 1, "b", 1, 5, 1, None),
        (2025, 1, "c", 1, 4, 3, None),
    ]


def test_rolling_price_spans_thirty_days_and_weights_by_listing_count(answer):
    silver = [
        make_dated_listing(2025, 1, 1, 10),
        make_dated_listing(2025, 1, 1, 10),
        make_dated_listing(2025, 1, 30, 70),
        make_dated_listing(2025, 1, 31, 90),
    ]
    assert [
        row[3:] for row in sorted(answer("market_rolling_price", silver=silver))
    ] == [
        (2, 2, 10, 10),
        (1, 3, 30, 10),
        (1, 2, 80, 80),
    ]


def test_yield_by_rooms_requires_sale_and_rental_listings(answer):
    silver = [
        {"precio_usd": 120_000},
        RENT | {"precio_usd": 400},
        RENT | {"precio_usd": 600},
    ]
    silver += [
        {"ambientes": "3"},
        RENT | {"ambientes": "3", "precio_usd": 0},
        {"ambientes": "4"},
    ]
    assert sorted(answer("market_yield_by_rooms", silver=silver)) == [
        (2025, "tigre", "2", 1, 2, 120_000, 500, 5, 20),
        (2025, "tigre", "3", 1, 1, 100_000, 0, 0, None),
    ]


def test_fee_is_flagged_only_when_it_exceeds_rent(answer):
    silver = [
        RENT | {"precio_usd": 300, "expensas_usd": fee} for fee in (0, 100, 300, 300.01)
    ]
    assert answer("market_fee_burden", silver=silver) == [
        (NORTH, "tigre", 4, 1, 1, 2, 200, 500, 0.4)
    ]


def test_feature_premium_compares_listings_with_same_room_count(answer):
    with_parking = {"cochera": True}
    silver = [
        {"precio_por_m2": 1000, "cochera": None},
        {},
        with_parking | {"precio_por_m2": 3000},
    ]
    silver += [with_parking | {"ambientes": "5", "precio_por_m2": 9000}]
    assert sorted(answer("market_feature_premium", silver=silver)) == [
        ("venta", "Bueno", False, 2, 0.75, 0.75),
        ("venta", "Bueno", True, 2, 1.25, 1.25),
    ]


def test_imputation_falls_back_from_peer_group_to_global_statistics(answer):
    complete_rows = [{"m2_cubiertos": 25}, {"m2_cubiertos": 50, "antiguedad": 15}]
    complete_rows += [{"m2_cubiertos": 50, "antiguedad": 90, "ambientes": "3"}]
    incomplete_rows = [
        {"antiguedad": 999},
        {"antiguedad": 999, "partido": None, "m2_totales": 80},
    ]
    assert sorted(
        answer("impute_missing_attributes", silver=complete_rows + incomplete_rows)
    )[2:] == [
        (3, 50, 90, False, False),
        (4, 37.5, 12.5, True, True),
        (5, 80, 15, True, True),
    ]


def test_corrected_fx_rate_is_forward_filled_until_next_valid_rate(answer):
    quotes = [
        (day(1), delivery_timestamp(0), 900),
        (day(1), delivery_timestamp(1), 800),
        (day(2), delivery_timestamp(2), 0),
    ]
    bronze = [
        {"moneda": "ARS", "precio": "15200", "fecha": str(day(n))} for n in (0, 3)
    ]
    rows = answer(
        "prices_at_daily_rate", [*bronze, {"fecha": str(day(4))}], quotes=quotes
    )
    assert sorted(row[2:] for row in rows) == [
        (day(0), 10, None, 1520, 10),
        (day(3), 10, day(1), 800, 19),
        (day(4), 100_000, None, None, 100_000),
    ]


def test_zone_rules_conflict_only_when_labels_differ(answer, configure):
    patterns = [
        ("%tigre%", "tigre"),
        ("%delta%", "tigre"),
        ("%norte%", "pilar"),
        ("%sur%", "lanus"),
    ]
    rules = [(n, "partido", *rule) for n, rule in enumerate(patterns)]
    bronze = [{"zona": zone} for zone in ("Delta TIGRE norte", "norte", None)]
    rows = answer("zone_rule_coverage", bronze, rules=rules)
    assert [row[3:] for row in sorted(rows)] == [
        (1, 1, 0),
        (1, 0, 0),
        (2, 1, 1),
        (0, 0, 0),
    ]

    configure({MAX_RULES_SETTING: 3})
    with pytest.raises(ValueError, match=MAX_RULES_SETTING):
        answer("zone_rule_coverage", bronze, rules=rules)


def test_refresh_diff_compares_latest_price_per_listing(answer):
    undated_listing = {"url": AD, "precio_usd": 1, "fecha_publicacion": None}
    silver = [{}, {"precio_usd": 110_000}, {}, undated_listing]
    bronze = [{}, {"url": OTHER_AD}, {"url": "https://ads.example/new"}]
    assert [
        row[1:] for row in sorted(answer("silver_refresh_diff", bronze, silver))
    ] == [
        ("same", 100_000, 100_000, 0),
        ("repriced", 110_000, 100_000, -10_000),
        ("removed", 100_000, None, None),
        ("added", None, 100_000, None),
    ]


def test_reposts_are_linked_transitively_through_shared_url(answer):
    page_address_pairs = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3")]
    bronze = [
        {"url": f"https://ads.example/{page}", "numero": street_number}
        for page, street_number in page_address_pairs
    ]
    assert answer("repost_share_by_district", bronze) == [("tigre", "venta", 4, 2, 0.5)]


def test_price_parsing_handles_arbitrarily_long_exponents(answer):
    rows = answer(
        "silver_prepare_listings",
        [{"precio": "1e-999999999"}, {"precio": "1e+0099999"}],
    )
    assert [row.precio_usd for row in rows] == [0, None]


def _sigma_clip(prices: list[float]) -> tuple:
    remaining, iterations = prices, 0
    while True:
        log_prices = list(map(math.log, remaining))
        mean, threshold = statistics.mean(log_prices), 3 * statistics.stdev(log_prices)
        inliers = [
            price
            for price, log_price in zip(remaining, log_prices)
            if abs(log_price - mean) <= threshold
        ]
        if inliers == remaining:
            return (
                len(prices),
                len(remaining),
                iterations,
                min(remaining),
                max(remaining),
                math.exp(mean),
            )
        remaining, iterations = inliers, iterations + 1


def test_sigma_clipping_retains_all_markets_after_removing_extreme_outliers(answer):
    prices_by_market = {
        f"d{n}": ["111111111"] * n + ["111111111.11"] * 10 + ["98500"]
        for n in range(10, 18)
    }
    prices_by_market["layers"] = ["1000", "1100"] * 20 + ["2000", "9000", "900000"]
    bronze = [
        {"zona": name, "precio": price}
        for name in prices_by_market
        for price in prices_by_market[name]
    ]
    rules = [(n, "partido", name, name) for n, name in enumerate(prices_by_market)]
    expected = [
        (name, "venta", *_sigma_clip([float(Decimal(price) / 50) for price in prices]))
        for name, prices in prices_by_market.items()
    ]
    assert_same_rows(answer("iterative_price_clipping", bronze, rules=rules), expected)

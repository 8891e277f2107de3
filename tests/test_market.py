"""Tests for market metrics that have no SQL equivalent or need specific input rows."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from ochava.market.comparables import comparable_valuation
from ochava.market.indices import repeat_listing_index
from ochava.sources.extracts import read_silver
from tests.builders import silver_rows
from tests.comparison import assert_same_rows


def _index_by_least_squares(listings) -> list[tuple]:
    min_prices = defaultdict(dict)
    for row in listings:
        if row.precio_usd > 0 and row.tipo_operacion and row.fecha_publicacion:
            months = min_prices[row.region, row.tipo_operacion, row.url]
            month = f"{row.fecha_publicacion:%Y-%m}"
            months[month] = min(row.precio_usd, months.get(month, math.inf))
    pairs_by_market = defaultdict(list)
    for (*market, _), months in min_prices.items():
        for earlier, later in itertools.pairwise(sorted(months)):
            pairs_by_market[tuple(market)].append(
                (earlier, later, math.log(months[later] / months[earlier]))
            )

    index = []
    for market, pairs in pairs_by_market.items():
        connected = {min(pairs)[0]}
        for _ in {pair[0] for pair in pairs}:
            connected |= {
                month
                for pair in pairs
                if connected & set(pair[:2])
                for month in pair[:2]
            }
        months, pairs = sorted(connected), [
            pair for pair in pairs if pair[0] in connected
        ]
        design_matrix = np.array(
            [[(m == end) - (m == start) for m in months] for start, end, _ in pairs]
        )
        effects = [
            0,
            *np.linalg.lstsq(design_matrix[:, 1:], [pair[2] for pair in pairs])[0],
        ]
        for month, count, effect in zip(
            months, abs(design_matrix).sum(axis=0), effects
        ):
            index.append((*market, month, int(count), 100 * math.exp(effect)))
    return index


@pytest.mark.parametrize("extracts", ["small_dir", "medium_dir", "awkward_dir"])
def test_repeat_index_matches_regression_on_individual_pairs(spark, request, extracts):
    silver = read_silver(spark, request.getfixturevalue(extracts))
    expected = _index_by_least_squares(silver.collect())
    assert_same_rows(repeat_listing_index(silver).collect(), expected)


def test_repeat_index_excludes_months_disconnected_from_base_month(spark):
    prices = [("a", 1, 100), ("a", 3, 120), ("a", 3, 110), ("b", 2, 100), ("b", 4, 300)]
    rows = (
        {"url": url, "fecha_publicacion": date(2025, month, 9), "precio_usd": price}
        for url, month, price in prices
    )
    index = repeat_listing_index(silver_rows(spark, *rows)).select(
        "anio_mes", "price_index"
    )
    assert_same_rows(index.collect(), [("2025-01", 100.0), ("2025-03", 110.0)])


@pytest.mark.parametrize(
    "k, days, hot_share", [(1, 30, 0.3), (2, 4, 0.3), (3, 30, 0.95), (10, 6, 0.5)]
)
def test_comparables_match_brute_force_in_large_group_with_skewed_urls(
    spark, k, days, hot_share
):
    rng = random.Random(k)
    rows = [
        {
            "url": "hot" if rng.random() < hot_share else f"ad {rng.randint(0, 80)}",
            "fecha_publicacion": date(2025, 1, 1) + timedelta(rng.randrange(days)),
            "m2_totales": rng.choice(
                [40, 45, 50, 50, 50, 55, 60, 61, rng.randint(20, 400)]
            ),
            "precio_por_m2": rng.randint(1, 60),
        }
        for _ in range(600)
    ]

    def compute_expected_valuation(subject: dict) -> tuple:
        area = subject["m2_totales"]
        candidates = sorted(
            (-other["fecha_publicacion"].toordinal(), area_diff, other["precio_por_m2"])
            for other in rows
            if (area_diff := abs(other["m2_totales"] - area)) * 5 <= area
            and other["url"] != subject["url"]
            and other["fecha_publicacion"] < subject["fecha_publicacion"]
        )
        prices = [float(price) for *_, price in candidates[:k]]
        return len(prices), statistics.median(prices) * area if prices else None

    valuations = comparable_valuation(silver_rows(spark, *rows), k, tile_rows=25).drop(
        "precio_usd"
    )
    expected = [
        (listing_id, *compute_expected_valuation(row))
        for listing_id, row in enumerate(rows, start=1)
    ]
    assert_same_rows(valuations.collect(), expected)


@pytest.mark.parametrize("tile_rows", [2, 100])
def test_valuation_keeps_duplicates_and_drops_rows_with_null_required_columns(
    spark, tile_rows
):
    duplicate = {
        "propiedad_id": 1,
        "url": "twice",
        "fecha_publicacion": date(1969, 12, 31),
    }
    required_columns = [
        "partido",
        "tipo_operacion",
        "ambientes",
        "fecha_publicacion",
        "precio_por_m2",
    ]
    silver = silver_rows(
        spark,
        duplicate,
        duplicate,
        {"precio_por_m2": 5000},
        {"m2_totales": None},
        {"ambientes": ""},
        {"fecha_publicacion": date(2925, 1, 1)},
        {"fecha_publicacion": date(2925, 1, 1), "url": "twice"},
        *({column: None} for column in required_columns),
    )
    valuations = comparable_valuation(silver, tile_rows=tile_rows).drop("precio_usd")
    without_comparables = [(listing_id, 0, None) for listing_id in (1, 1, 4, 5)]
    with_comparables = [(3, 2, 100_000.0), (6, 3, 100_000.0), (7, 1, 250_000.0)]
    assert_same_rows(valuations.collect(), without_comparables + with_comparables)

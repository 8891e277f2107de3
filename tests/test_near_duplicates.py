"""Compare near-duplicate detection with a brute-force reference. Streets and hosts are synthetic."""

import itertools
import random
from decimal import Decimal

import pytest

from ochava.matching.near_duplicates import near_duplicates
from ochava.plans.silver import prepare_listings
from tests.builders import SETTINGS, make_bronze_df
from tests.comparison import assert_same_rows


def _url(listing_id: int) -> str:
    return f"https://ads.example/{listing_id:03}"


def _find_near_duplicate_pairs(spark, rows: list[dict], shard_ads: int) -> list:
    listings = prepare_listings(make_bronze_df(spark, *rows), SETTINGS)
    return near_duplicates(listings, shard_ads=shard_ads).collect()


@pytest.mark.parametrize("shard_ads", [20, 500])
def test_pairs_are_emitted_once_across_area_buckets_for_skewed_and_unskewed_addresses(
    spark, shard_ads
):
    rng = random.Random(1)
    street_numbers = [120] * 200 + [rng.randint(1, 10) for _ in range(200)]
    # All names are prefixes of the same string, so edit distance equals the difference in length.
    streets = ["Orrifilvanequen"[: rng.randint(9, 15)] for _ in street_numbers]
    areas = [Decimal(rng.randrange(4500, 5600, 25)).scaleb(-2) for _ in street_numbers]
    rows = [
        {
            "url": _url(n),
            "numero": str(number),
            "calle": street,
            "metros_cuadrados_totales": str(m2),
        }
        for n, (number, street, m2) in enumerate(zip(street_numbers, streets, areas))
    ]
    expected = [
        (_url(a), _url(b), edit_distance, abs(areas[a] - areas[b]))
        for a, b in itertools.combinations(range(len(street_numbers)), 2)
        if street_numbers[a] == street_numbers[b]
        and (edit_distance := abs(len(streets[a]) - len(streets[b]))) <= 2
        and max(areas[a], areas[b]) <= min(areas[a], areas[b]) * Decimal("1.02")
    ]
    assert_same_rows(_find_near_duplicate_pairs(spark, rows, shard_ads), expected)


@pytest.mark.parametrize("shard_ads", [1, 500])
def test_exact_duplicates_and_incomplete_rows_add_no_pairs(spark, shard_ads):
    matching_rows = [
        {"url": _url(1), "piso": None},
        {"url": _url(2), "piso": " ", "calle": "ORRIFIL "},
    ]
    incomplete_rows = [
        {"url": _url(n), field: None}
        for n, field in enumerate(
            ["url", "calle", "numero", "metros_cuadrados_totales"] * 2, 3
        )
    ]
    assert _find_near_duplicate_pairs(
        spark, matching_rows * 2 + incomplete_rows, shard_ads
    ) == [(_url(1), _url(2), 0, 0)]

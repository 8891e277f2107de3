"""Tests for amount repair and street name standardization, using injected synthetic errors."""

import random
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ochava.cleaning.currency_repair import repair_amounts
from ochava.matching import queries as matching
from ochava.matching.streets import build_street_lookup
from ochava.plans.silver import prepare_listings
from ochava.sources.extracts import read_bronze
from tests.builders import SETTINGS, make_bronze_df, collect_sorted_column, make_df

QUOTE_SCHEMA = "rate_date date, published_at timestamp_ntz, ars_per_usd decimal(15,2)"


def test_each_error_type_is_repaired_at_daily_exchange_rate(spark):
    expected = {
        ("98500", "USD"): ("as_stated", 98_500),
        ("$ 98500", "USD"): ("as_stated", 98_500),
        ("98.500", "USD"): ("separator", 98_500),
        ("98,500,000", "ARS"): ("separator", 98_500),
        ("98500", "ARS"): ("currency", 98_500),
        ("98500", "dollars"): ("currency", 98_500),
        ("98500000", "USD"): ("currency", 98_500),
        ("98.500", "ARS"): ("separator_and_currency", 98_500),
        ("98500", "U$S"): ("as_stated", 98_500),
        ("98.500", "Dólares"): ("separator", 98_500),
        ("98500", "EUR"): ("unknown_currency", None),
        ("1", "USD"): ("implausible", None),
        ("111111111", "USD"): ("missing", None),
        ("consultar", "USD"): ("missing", None),
        (None, "USD"): ("missing", None),
    }
    test_rows = (
        {"id": "suspect", "precio": price, "moneda": currency}
        for price, currency in expected
    )
    bronze = make_bronze_df(spark, *[{}] * 20, *test_rows)
    quotes = make_df(
        spark, [(date(2026, 3, 1), datetime(2026, 3, 1, 18), 1000)], QUOTE_SCHEMA
    )

    rows = repair_amounts(bronze, quotes, SETTINGS).where("id = 'suspect'").collect()

    assert {
        (r.precio, r.moneda): (r.price_repair, r.repaired_precio_usd) for r in rows
    } == expected


def test_ars_fees_in_usd_listings_are_repaired_even_when_in_the_majority(spark):
    ars_listing = {"moneda": "ARS", "precio": "152000000", "expensas": "76000"}
    bronze = make_bronze_df(
        spark, ars_listing, {"expensas": "60"}, *[{"expensas": "152000"}] * 5
    )
    repaired = repair_amounts(bronze, make_df(spark, [], QUOTE_SCHEMA), SETTINGS)
    assert set(
        repaired.select("expensas", "fee_repair", "repaired_expensas_usd").collect()
    ) == {
        ("76000", "as_stated", Decimal(50)),
        ("60", "as_stated", Decimal(60)),
        ("152000", "currency", Decimal(100)),
    }


def test_prices_are_repaired_without_false_positives_for_any_area(spark):
    rng, rows, expected = random.Random(0), [], {}
    for area in [*rng.choices(range(25, 150), k=200), *[1.2, 1750, 3000, 20_000] * 3]:
        price = round(area * rng.uniform(1000, 4000))
        cases = {
            (str(price), "USD"): "as_stated",
            (str(price * 1520), "pesos"): "as_stated",
            (str(price), "ARS"): "currency",
            (str(price * 1520), "U$S"): "currency",
            (f"{price:_}".replace("_", "."), "USD"): "separator",
        }
        for (raw_price, currency), repair in cases.items():
            # A currency error that yields a typical property price is indistinguishable from an
            # incorrect area.
            if repair != "currency" or 25 <= area < 150:
                expected[row_id := str(len(rows))] = repair, price
                area_field = {"metros_cuadrados_totales": str(area)}
                rows.append(
                    {"id": row_id, "precio": raw_price, "moneda": currency} | area_field
                )

    repaired = repair_amounts(
        make_bronze_df(spark, *rows), make_df(spark, [], QUOTE_SCHEMA), SETTINGS
    )

    assert {
        r.id: (r.price_repair, r.repaired_precio_usd) for r in repaired.collect()
    } == expected


def test_street_variants_are_standardized_without_merging_similar_streets(spark):
    street_numbers = {
        "Av. Curmibén": range(1, 21),
        " AVENIDA  CURMIBEN": [30],
        "Av Curmibén": [31],
        "Av. Curmbén": [32],
        "Av. Curmiibén": [33],
        "Av. Curimbén": [34],
        "Av. Curmilén": [35],
        "Pasaje Curmibén": [36],
        "Naltamar": [1, 2, 3],
        "Nalamar": [4, 5],
        "Naltmaar": [3],
        "Calle 122": range(1, 21),
        "Calle 12": [1],
        "PASAJE FIRVEDAL": [1, 2],
        "Pasaje Firvedal": [3],
        "LOS  TILOS": [1],
        "Sin calle": [1],
        "...": [1],
        None: [1],
    }
    rows = (
        {"calle": street, "numero": str(number)}
        for street in street_numbers
        for number in street_numbers[street]
    )
    repost = {"calle": "Naltamar", "numero": "1"}
    reposts = (repost | {"url": f"https://ads.example/{n}"} for n in range(30))
    listings = prepare_listings(make_bronze_df(spark, *rows, *reposts), SETTINGS)

    street_lookup = build_street_lookup(listings).collect()

    assert {row.calle: (row.standard_name, row.variant) for row in street_lookup} == {
        "Av. Curmibén": ("Av. Curmibén", "standard"),
        " AVENIDA  CURMIBEN": ("Av. Curmibén", "spelling"),
        "Av Curmibén": ("Av. Curmibén", "spelling"),
        "Av. Curmbén": ("Av. Curmibén", "typo"),
        "Av. Curmiibén": ("Av. Curmibén", "typo"),
        "Av. Curimbén": ("Av. Curmibén", "typo"),
        "Av. Curmilén": ("Av. Curmilén", "standard"),
        "Pasaje Curmibén": ("Pasaje Curmibén", "standard"),
        "Naltamar": ("Naltamar", "standard"),
        "Nalamar": ("Nalamar", "standard"),
        "Naltmaar": ("Naltamar", "typo"),
        "Calle 122": ("Calle 122", "standard"),
        "Calle 12": ("Calle 12", "standard"),
        "PASAJE FIRVEDAL": ("Pasaje Firvedal", "spelling"),
        "Pasaje Firvedal": ("Pasaje Firvedal", "standard"),
        "LOS  TILOS": ("Los Tilos", "spelling"),
        "Sin calle": ("Sin calle", "placeholder"),
        "...": ("Sin calle", "placeholder"),
    }


def test_injected_typos_map_to_original_street(spark, data_dir):
    listings = prepare_listings(read_bronze(spark, str(data_dir / "sf0.1")), SETTINGS)
    transposed = F.regexp_replace("calle", r"(\p{L})(\p{L})(\p{L})$", "$2$1$3")
    is_sampled = F.xxhash64("url") % 100 == 0
    corrupted = listings.withColumn(
        "calle", F.when(is_sampled, transposed).otherwise(F.col("calle"))
    )

    standard_names = dict(
        build_street_lookup(corrupted).select("calle", "standard_name").collect()
    )

    injected = (
        listings.where(is_sampled).select("calle", transposed).distinct().collect()
    )
    restored = [
        standard_names[typo] == standard_names[street]
        for street, typo in injected
        if street in standard_names
    ]
    assert len(restored) > 200 and sum(restored) >= 0.95 * len(restored)


def test_synthetic_streets_are_standardized_without_false_merges(spark):
    rng = random.Random(0)
    syllables = "bel cor dan fir gal lun mar nal pol ros tur ven".split()
    streets = sorted({"".join(rng.sample(syllables, 3)).title() for _ in range(300)})
    expected = {street: street for street in streets}
    rows = []
    for street in streets:
        rows += [
            {"calle": street, "numero": str(number)}
            for number in range(1, rng.randint(2, 6))
        ]
        if rng.random() < 0.3:
            pos = rng.randrange(1, 8)
            replacement = rng.choice(
                [
                    street[pos + 1],
                    street[pos] + street[pos : pos + 2],
                    street[pos + 1] + street[pos],
                ]
            )
            expected[typo := street[:pos] + replacement + street[pos + 2 :]] = street
            rows.append({"calle": typo, "numero": "900"})

    street_lookup = build_street_lookup(
        prepare_listings(make_bronze_df(spark, *rows), SETTINGS)
    )

    standard_names = dict(street_lookup.select("calle", "standard_name").collect())
    typos = expected.keys() - streets
    assert all(standard_names[street] == street for street in streets)
    assert (
        sum(standard_names[typo] == expected[typo] for typo in typos)
        >= 0.9 * len(typos)
        > 50
    )


def test_every_bronze_street_spelling_has_a_standard_name(spark, medium_dir):
    spellings = read_bronze(spark, medium_dir).select("calle").dropna().distinct()
    standardized = matching.standardize_street_names(spark, medium_dir).dropna()
    assert collect_sorted_column(standardized, "calle") == collect_sorted_column(
        spellings, "calle"
    )


def test_street_standardization_finds_more_cross_listings(spark, medium_dir):
    raw_count, standardized_count = (
        query(spark, medium_dir).agg(F.sum(F.col("url_count") - 1)).first()[0]
        for query in (
            matching.cross_listing_duplicates,
            matching.cross_listings_by_standard_street,
        )
    )
    assert standardized_count > 1.05 * raw_count

"""Unit tests for the cleaning expressions. Invalid inputs are synthetic."""

import itertools
import math
import random
from datetime import date
from decimal import Decimal, InvalidOperation
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import functions as F

from ochava import CleaningRules, LoadSettings, ZoneRule
from ochava.functions import arithmetic, attributes, keys, money, parsing, similarity
from ochava.functions.literals import quote_sql_string
from ochava.plans.silver import classify_zones
from ochava.sources.extracts import read_rules
from tests.builders import make_df

RATE = Decimal(1520)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Assert that an expression maps each input (a string or tuple of strings) to its expected value."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(function, expected: dict) -> None:
        inputs = [key if isinstance(key, tuple) else (key,) for key in expected]
        df = make_df(
            spark, inputs, ", ".join(f"c{n} string" for n in range(len(inputs[0])))
        )
        results = df.select(function(*map(F.col, df.columns))).collect()
        assert {key: result[0] for key, result in zip(expected, results)} == expected

    return assert_outputs


def test_numbers_are_rounded_half_away_from_zero(check):
    valid = {
        "45.125": "45.13",
        "-45.125": "-45.13",
        "\t98e3 ": "98000",
        "+.5": "0.5",
        "5.": "5",
    }
    invalid = ["NaN", "Infinity", "45,5", "12d", "١", "\xa05", "", None]
    invalid += ["1e", "1e999999999", "9" * 14]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    check(partial(parsing.parse_number, data_type=parsing.AMOUNT_TYPE), expected)


def test_unsigned_numbers_allow_only_digits_and_one_decimal_point(check):
    invalid = [" 1", "1\n", "1,5", "-1", "1e3", ".5", "5.", None]
    check(
        parsing.parse_unsigned_number,
        {"007": 7.0, "1.50": 1.5} | dict.fromkeys(invalid),
    )


def test_floats_must_be_finite(check):
    check(
        parsing.parse_finite_float,
        {" -2.5 ": -2.5, "1e39": None, "inf": None, "2f": None},
    )


def test_dates_are_parsed_or_fall_back_to_default(check):
    today, day = date(2026, 7, 1), date(2026, 3, 4)
    invalid = [
        "2026-02-30",
        "04/03/2026",
        "12026-03-04",
        "+2026",
        "0000",
        "2026-03 10:00",
        None,
    ]
    valid = {"2026": date(2026, 1, 1), "2026-3": date(2026, 3, 1), " 2026-3-4\n": day}
    valid |= {"2026-03-04T10": day, "2026-03-04 at noon": day}
    check(
        partial(parsing.date_or_default, default=today),
        valid | dict.fromkeys(invalid, today),
    )


def test_prices_are_converted_to_usd(check):
    check(
        partial(money.price_to_usd, ars_per_usd=RATE),
        {
            ("152000", "ARS"): Decimal(100),
            ("152000", "dollars"): Decimal(100),
            ("1.005", "USD"): Decimal("1.01"),
            ("7.6", "Pesos"): Decimal("0.01"),
            ("7.599999999999999", "Pesos"): Decimal(0),
            ("1e-30", "USD"): Decimal(0),
            ("1.52e15", "ARS"): Decimal("1e12"),
            ("1.52e15", "USD"): None,
            ("0.0e5", "USD"): None,
            ("-5", "USD"): None,
            ("consultar", "USD"): None,
        },
    )


def _convert_to_exact_usd(text: str, rate: int) -> Decimal | None:
    try:
        amount = Fraction(Decimal(text))
    except InvalidOperation:
        return None
    cents = math.floor(amount * 100 / rate + Fraction(1, 2))
    return Decimal(cents).scaleb(-2) if amount > 0 and cents < 10**15 else None


def test_prices_match_exact_arithmetic_on_random_strings(check):
    rng = random.Random(5)
    parts = [
        ["", "", "", " ", "\t", "+", "-", "0" * 45],
        ["", "0", "7", "22", "1520", "9" * 13, "1519" + "9" * 13],
        ["", "", ".", ".6", ".8", ".005", ".995", ".00499999", ",5", "." + "3" * 60],
        ["", "", "", "e0", "E+3", "e-2", "e-45", "e45", "e", " ", "\n", "d", " 1"],
    ]
    texts = {"".join(map(rng.choice, parts)) for _ in range(5000)}
    expected = {
        (text, currency): _convert_to_exact_usd(text, rate)
        for text in texts
        for currency, rate in (("USD", 1), ("ARS", 1520))
    }
    check(partial(money.price_to_usd, ars_per_usd=RATE), expected)


def test_unknown_fees_default_to_zero(check):
    expected = {
        ("76000", "ARS"): 50,
        ("76000", "USD"): 76_000,
        (None, "USD"): 0,
        ("n/a", "ARS"): 0,
    }
    check(partial(money.fees_to_usd, ars_per_usd=RATE), expected)


def test_coarse_price_conversion_rounds_ars_amounts(check):
    expected = {("68400", "ARS"): 50.0, ("7000", "ARS"): 0.0, ("123.45", "USD"): 123.45}
    check(
        lambda price, currency: money.price_to_usd_coarse(
            price.cast("double"), currency, RATE
        ),
        expected,
    )


def test_room_counts_are_bucketed(check):
    unspecified = dict.fromkeys(
        ["0.9", "20.1", "1e400", "mono", None], "No Especificado"
    )
    bucketed = {"2.5": "3", "9.6": "10", "10": "10+", "20": "10+"}
    check(attributes.bucket_rooms, bucketed | unspecified)


def test_invalid_ages_map_to_sentinel(check):
    unknown = dict.fromkeys(["151", "-1", "5.0", "9" * 30, None], 999)
    check(attributes.range_or_sentinel, {"0": 0, " +150 ": 150} | unknown)


def test_parking_flag_requires_exact_match(check):
    expected = dict.fromkeys(["tiene", "1", "TRUE"], True)
    check(
        attributes.parse_flag,
        expected | dict.fromkeys(["Tiene", "1.0", " 1", None], False),
    )


def test_condition_synonyms_map_to_canonical_labels(check):
    expected = {
        "PREMIUM": "Excelente",
        "reciclado": "A Refaccionar",
        " bueno": "No Especificado",
    }
    check(partial(attributes.map_synonyms, labels=CleaningRules().conditions), expected)
    check(partial(attributes.map_synonyms, labels={}), {"bueno": "No Especificado"})


def test_ratios_are_null_on_division_by_zero_or_overflow(check):
    expected = {("1", "8"): Decimal("0.13"), ("1", "0"): None, ("9" * 13, "0.01"): None}
    check(
        lambda *cols: arithmetic.safe_ratio(
            *(c.cast(parsing.AMOUNT_TYPE) for c in cols)
        ),
        expected,
    )


def test_row_hash_formats_price_with_two_decimal_places(check):
    def matches_expected_hash(url, price):
        return keys.row_hash(url, price.cast(parsing.AMOUNT_TYPE)) == F.md5(
            F.lit("u|5.00")
        )

    check(matches_expected_hash, {("u", "5"): True})


@pytest.mark.parametrize(
    "text", ["it's", "a\\b", "${spark.app.name}", "{x}", "line\nbreak"]
)
def test_quoted_sql_strings_round_trip(spark, text):
    assert spark.sql(f"SELECT {quote_sql_string(text)}").first()[0] == text


def _resolve_zones(spark, zones, rules) -> dict:
    classified_df = classify_zones(
        make_df(spark, [(zone,) for zone in zones], "zona string"), rules
    )
    return {row.zona: (row.partido, row.region) for row in classified_df.collect()}


def test_first_matching_zone_rule_takes_precedence(spark):
    expected = {
        " Castelar-OESTE ": ("moron", "gba zona oeste"),
        "tigre": ("tigre", "no especifica"),
        "cabanas-pilar-norte": ("capital federal", "capital federal"),
        "lopez vicente": ("no especifica", "no especifica"),
        "morón": ("no especifica", "no especifica"),
        None: ("no especifica", "no especifica"),
    }
    assert _resolve_zones(spark, expected, CleaningRules().zones) == expected


def test_only_the_percent_sign_is_a_wildcard(spark):
    resolved = _resolve_zones(
        spark, ["a_b", "axb"], [ZoneRule(1, "partido", "a_b", "hit")]
    )
    assert resolved == {
        "a_b": ("hit", "no especifica"),
        "axb": ("no especifica", "no especifica"),
    }


def test_default_rules_match_rule_tables(spark, small_dir):
    assert read_rules(spark, small_dir) == CleaningRules()


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_strings_within_edit_distance_share_a_blocking_key(spark, max_edits):
    texts = [
        "".join(letters)
        for n in range(1, 8)
        for letters in itertools.product("añ", repeat=n)
    ]
    df = make_df(spark, [(text,) for text in texts], "text string")
    probes_df = df.select("text", similarity.probe_keys("text", max_edits)).toDF(
        "a", "probes"
    )
    segments_df = df.select("text", similarity.segment_keys("text", max_edits)).toDF(
        "b", "pieces"
    )
    is_similar = (F.length("a") >= F.length("b")) & (
        F.levenshtein("a", "b") <= max_edits
    )
    assert (
        probes_df.join(segments_df, is_similar)
        .where(~F.arrays_overlap("probes", "pieces"))
        .isEmpty()
    )


@pytest.mark.parametrize(
    "bad",
    [{"ars_per_usd": 0}, {"ars_per_usd": float("nan")}, {"price_tails": (0.9, 0.1)}],
)
def test_settings_are_validated(bad):
    with pytest.raises(ValueError):
        LoadSettings(**bad)

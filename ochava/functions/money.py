"""Currency detection and conversion to USD."""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ochava.functions.arithmetic import safe_ratio
from ochava.functions.parsing import (
    AMOUNT_TYPE,
    UNROUNDED_TYPE,
    cast_number,
    is_positive_number,
)
from ochava.rules import DOLLAR_MARKERS, PESO_MARKERS


def _contains_any_marker(currency: Column, markers: Sequence[str]) -> Column:
    currency_lower = F.lower(currency)
    return reduce(operator.or_, (currency_lower.contains(marker) for marker in markers))


def is_pesos(currency: Column) -> Column:
    """Check whether the currency name contains a peso marker. ``dollars`` also matches."""
    return _contains_any_marker(currency, PESO_MARKERS)


def is_known_currency(currency: Column) -> Column:
    """Check whether the currency name contains a dollar or peso marker."""
    return _contains_any_marker(currency, DOLLAR_MARKERS + PESO_MARKERS)


def price_to_usd(
    amount: Column, currency: Column, ars_per_usd: Decimal | Column
) -> Column:
    """Convert a positive amount to USD, exact to the cent; return null for any other value."""
    converted = safe_ratio(cast_number(amount, UNROUNDED_TYPE), F.lit(ars_per_usd))
    amount_usd = F.when(is_pesos(currency), converted).otherwise(
        cast_number(amount, AMOUNT_TYPE)
    )
    return F.when(is_positive_number(amount), amount_usd)


def fees_to_usd(
    amount: Column, currency: Column, ars_per_usd: Decimal | Column
) -> Column:
    """Convert fees with :func:`price_to_usd`, defaulting missing or invalid values to zero."""
    return F.coalesce(
        price_to_usd(amount, currency, ars_per_usd), F.lit(0).cast(AMOUNT_TYPE)
    )


def price_to_usd_coarse(
    amount: Column, currency: Column, ars_per_usd: Decimal
) -> Column:
    """Convert a numeric ``ARS`` amount to the nearest 10 USD; leave other amounts unchanged."""
    return F.when(
        currency == "ARS", F.round(amount / float(ars_per_usd), -1)
    ).otherwise(amount)

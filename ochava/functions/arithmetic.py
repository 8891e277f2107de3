"""Division and rounding helpers. Rounded quotients are exact; division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ochava.functions.parsing import AMOUNT_TYPE


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals and round half up to ``AMOUNT_TYPE``; return null on overflow."""
    return F.try_divide(numerator, denominator).try_cast(AMOUNT_TYPE)


def quotient(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def stable_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide amounts, or their medians, so that the result is safe to compare and group by.

    Both operands are scaled to integers first, so equal fractions produce identical doubles.
    """
    return quotient(numerator * 1000, denominator * 1000)


def percent_of(count: Column, total: Column, scale: int) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up from its exact value."""
    return F.round(F.try_divide(count.cast("decimal(19,0)") * 100, total), scale).cast(
        "double"
    )


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a double half up, pre-rounding so that floating-point error does not affect ties."""
    return F.round(F.round(value, 8), scale)

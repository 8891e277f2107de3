"""Number and date parsing for crawled text. Invalid input returns null instead of raising.

Spark's casts are too permissive for listings (``NaN``, ``12d``, five-digit years) and are slow
to reject invalid input, so values are validated with a regex before casting.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(15,2)"
# Preserves the input precision, so values are rounded only once, after any arithmetic.
UNROUNDED_TYPE = "decimal(38,20)"

_MAGNITUDE_PATTERN = r"(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_NUMBER_PATTERN = rf"^\s*[+-]?{_MAGNITUDE_PATTERN}\s*\z"
_POSITIVE_NUMBER_PATTERN = rf"^\s*\+?(?=[0.]*[1-9]){_MAGNITUDE_PATTERN}\s*\z"
# Casting 1e-999999999 would expand it digit by digit; 1e-9999 gives the same result quickly.
_LONG_EXPONENT_PATTERN = r"([eE][+-]?)0*[1-9]\d{4,}"
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
_UNSIGNED_DECIMAL_PATTERN = r"^\d+(?:\.\d+)?\z"
_DATE_PATTERN = r"(?s)^\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?\s*\z"


def normalize_text(text: Column) -> Column:
    """Lowercase the text and trim spaces, preserving accents."""
    return F.lower(F.trim(text))


def cast_number(text: Column, data_type: str) -> Column:
    """Cast an already validated numeric string to ``data_type``; return null on overflow."""
    return F.regexp_replace(text, _LONG_EXPONENT_PATTERN, r"$1\9999").try_cast(
        data_type
    )


def parse_number(text: Column, data_type: str = UNROUNDED_TYPE) -> Column:
    """Parse a decimal (optional sign and exponent) as ``data_type``, rounded half away from zero."""
    return F.when(text.rlike(_NUMBER_PATTERN), cast_number(text, data_type))


def is_positive_number(text: Column) -> Column:
    """Check whether the text is a number greater than zero before any rounding."""
    return text.rlike(_POSITIVE_NUMBER_PATTERN)


def parse_finite_float(text: Column) -> Column:
    """Parse a float, returning null instead of infinity on overflow."""
    number = parse_number(text, "float")
    return F.when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer; decimals such as ``5.0`` are rejected."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_unsigned_number(text: Column) -> Column:
    """Parse a double strictly, accepting only digits with an optional fractional part."""
    return F.when(text.rlike(_UNSIGNED_DECIMAL_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-M`` or ``yyyy-M-d``; the last allows a suffix after a space or ``T``."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def date_or_default(text: Column, default: date) -> Column:
    """Parse a date, falling back to ``default`` if it is missing or invalid."""
    return F.coalesce(parse_date(text), F.lit(default))

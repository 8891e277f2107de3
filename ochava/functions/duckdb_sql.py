"""DuckDB SQL fragments that match the parsing and rounding of the Spark expressions.

Each package's ``duckdb_sql`` module holds reference implementations of its queries, written for
clarity rather than scale. The tests compare their results with Spark's.
"""

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"


def number(text: str) -> str:
    """Build SQL that parses text as an exact decimal, or null if invalid."""
    pattern = rf"^{_WHITESPACE_PATTERN}([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?){_WHITESPACE_PATTERN}$"
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS DECIMAL(30, 12))"


def unsigned_number(text: str) -> str:
    """Build SQL that parses digits with an optional fraction as a double, or null if invalid."""
    return (
        rf"CASE WHEN regexp_full_match({text}, '\d+(\.\d+)?') THEN {text}::DOUBLE END"
    )


def calendar_date(text: str) -> str:
    """Build SQL that parses text as a date, or null if invalid."""
    pattern = rf"(?s)^{_WHITESPACE_PATTERN}(\d{{4}})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?{_WHITESPACE_PATTERN}$"
    year, month, day = (
        f"nullif(regexp_extract({text}, '{pattern}', {n}), '')" for n in (1, 2, 3)
    )
    parts = (
        f"nullif({year}, '0000')",
        f"coalesce({month}, '1')",
        f"coalesce({day}, '1')",
    )
    return f"""TRY_CAST({" || '-' || ".join(parts)} AS DATE)"""


def rounded_quotient(numerator: str, denominator: str, scale: int = 2) -> str:
    """Build SQL for exact decimal division by integer arithmetic, rounded half away from zero."""
    dividend, divisor = (
        f"(({operand})::DECIMAL(28, 9) * 1000000000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    unscaled = f"(2 * {10**scale} * abs({dividend}) + abs({divisor})) // (2 * nullif(abs({divisor}), 0))"
    scale_factor = f"0.{'1'.rjust(scale, '0')}"
    signed = f"(sign({dividend}) * sign({divisor}) * ({unscaled}))::DECIMAL(30, 0) * {scale_factor}"
    return f"TRY_CAST({signed} AS DECIMAL(15, {scale}))"


def percentile(value: str, probability: float) -> str:
    """Build a SQL aggregate for the interpolated percentile, which is exact for decimals."""
    sorted_values = f"list_sort(list({value}) FILTER ({value} IS NOT NULL))"
    position = f"({probability} * (count({value}) - 1))"
    low, high = (
        f"{sorted_values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({low} + ({high} - {low}) * ({position} % 1)::DECIMAL(19, 6))"

"""Repair amounts with a wrong currency or a misparsed thousands separator.

Either error scales an amount by a factor of a thousand or more, far beyond the spread of real
prices. Each candidate interpretation of an amount is therefore tried in order, and the first one
within tolerance of the median, either in total or per square metre, is selected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.cleaning.exchange_rates import with_daily_rate
from ochava.functions.arithmetic import safe_ratio
from ochava.functions.money import is_known_currency, is_pesos
from ochava.functions.parsing import AMOUNT_TYPE, normalize_text, parse_number
from ochava.operators.barriers import compile_apart
from ochava.operators.lookup import as_lookup
from ochava.operators.quantiles import exact_median
from ochava.operators.reshape import stack_measures, value_where
from ochava.plans.silver import passes_checks, cast_listings, validity_checks
from ochava.settings import LoadSettings

# Just under sqrt(1000), so two interpretations are unlikely to both be plausible.
DEFAULT_TOLERANCE = 30

_GROUPED_THOUSANDS_PATTERN = r"^\d{1,3}([.,])\d{3}(?:\1\d{3})*\z"
# Placeholder values that sellers enter in a required field, such as 111111111.
_PLACEHOLDER_PATTERN = r"^(\d)\1{6,}(?:\.0+)?\z"
_USD_ALIAS_PATTERN = r"^(?:u\$[sd]?|d(?:o\p{M}?|ó)ll?ar(?:es)?)\z"
# Realistic area range for a home or lot, in square metres.
_VALID_AREA_RANGE = (1, 100_000)


def _normalize_currency(currency: Column) -> Column:
    """Map currency aliases to ``ARS`` or ``USD``, including aliases that silver rejects."""
    is_dollars = is_known_currency(currency) | normalize_text(currency).rlike(
        _USD_ALIAS_PATTERN
    )
    return F.when(is_pesos(currency) | (F.trim(currency) == "$"), "ARS").when(
        is_dollars, "USD"
    )


def _compute_median_amounts(listings: DataFrame, settings: LoadSettings) -> DataFrame:
    """Compute the median USD price and fee per operation type, in total and per square metre.

    About half of USD listings state their fees in pesos, so the median fee is taken from peso
    listings whenever there are any.
    """
    normalized_df = listings.where("currency IS NOT NULL").withColumn(
        "moneda", F.col("currency")
    )
    fee = F.nullif("expensas_usd", F.lit(0)).cast("double")
    amounts = {
        "price": F.col("precio_usd").cast("double"),
        "fee": fee,
        "peso_fee": F.when(F.col("currency") == "ARS", fee),
    }
    amounts |= {
        f"{name}_m2": amount / F.col("_area") for name, amount in amounts.items()
    }
    stacked_df = stack_measures(
        cast_listings(normalized_df, settings), ["_deal"], amounts
    )
    median = {
        name: value_where("median", measure=name).cast("double") for name in amounts
    }
    aggs = {}
    for unit in ("", "_m2"):
        aggs[f"typical_price{unit}"] = median[f"price{unit}"]
        aggs[f"typical_fee{unit}"] = F.coalesce(
            median[f"peso_fee{unit}"], median[f"fee{unit}"]
        )
    medians_df = exact_median(stacked_df, "value", ["_deal", "measure"])
    return medians_df.groupBy("_deal").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )


def _with_repaired_amount(
    listings: DataFrame, raw: str, typical: str, verdict: str, tolerance: float
) -> DataFrame:
    """Add ``repaired_<raw>_usd`` and record the chosen interpretation in the ``verdict`` column."""
    text = F.col("_text")
    in_pesos = F.col("_in_pesos")
    rate = F.col("ars_per_usd")
    digits_only = F.when(
        text.rlike(_GROUPED_THOUSANDS_PATTERN), F.translate(text, ".,", "")
    )
    # Prices are not written with three decimals, so try a thousands separator first for 280.000.
    candidates = {
        "separator": (F.col("_ungrouped"), in_pesos),
        "separator_and_currency": (F.col("_ungrouped"), ~in_pesos),
        "as_stated": (F.col("_literal"), in_pesos),
        "currency": (F.col("_literal"), ~in_pesos),
    }

    def is_plausible(amount: Column, is_ars: Column) -> Column:
        amount_usd = amount.cast("double") / F.when(is_ars, rate).otherwise(1).cast(
            "double"
        )
        total_in_range, per_m2_in_range = (
            amount_usd.between(expected / tolerance, expected * tolerance)
            for expected in (F.col(typical), F.col(f"{typical}_m2") * F.col("_area"))
        )
        return F.coalesce(total_in_range, amount > 0) | per_m2_in_range.eqNullSafe(True)

    def to_usd(amount: Column, is_ars: Column) -> Column:
        return F.when(is_ars, safe_ratio(amount, rate)).otherwise(amount)

    has_amount = (F.coalesce("_ungrouped", "_literal") > 0) & ~text.rlike(
        _PLACEHOLDER_PATTERN
    )
    first_plausible = F.coalesce(
        F.when(in_pesos.isNull(), "unknown_currency"),
        *(F.when(is_plausible(*args), name) for name, args in candidates.items()),
        F.lit("implausible"),
    )
    repaired_usd = F.coalesce(
        *(
            F.when(F.col(verdict) == name, to_usd(*args))
            for name, args in candidates.items()
        )
    )
    return (
        listings.withColumn("_text", F.btrim(raw, F.lit("$ \t")))
        .transform(compile_apart, "_text")
        .withColumns(
            {
                "_in_pesos": F.col("currency") == "ARS",
                "_literal": parse_number(text, AMOUNT_TYPE),
                "_ungrouped": digits_only.try_cast(AMOUNT_TYPE),
            }
        )
        .withColumn(verdict, F.when(has_amount, first_plausible).otherwise("missing"))
        .withColumn(f"repaired_{raw}_usd", repaired_usd)
        .drop("_text", "_in_pesos", "_literal", "_ungrouped")
    )


def repair_amounts(
    bronze: DataFrame,
    fx_rates: DataFrame,
    settings: LoadSettings,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return each bronze row's price and fees, as parsed by silver and repaired at the daily rate.

    ``price_repair`` and ``fee_repair`` hold the chosen interpretation: ``as_stated``,
    ``separator``, ``currency`` or ``separator_and_currency``. The repaired amount is null when the
    status is ``missing``, ``unknown_currency`` or ``implausible`` (no interpretation fits).
    The silver amounts are null for rows that silver rejects.

    Args:
        tolerance: An interpretation is plausible within this factor of the operation type's median.
    """
    area = F.col("m2_totales")
    is_valid = passes_checks(validity_checks())
    listings = cast_listings(bronze, settings).withColumns(
        {
            "currency": _normalize_currency(F.col("moneda")),
            "_deal": F.coalesce(normalize_text(F.col("tipo_operacion")), F.lit("")),
            "_area": F.when(area.between(*_VALID_AREA_RANGE), area.cast("double")),
            **{
                name: F.when(is_valid, F.col(name))
                for name in ("precio_usd", "expensas_usd")
            },
        }
    )
    return (
        with_daily_rate(listings, fx_rates, settings)
        .join(as_lookup(_compute_median_amounts(listings, settings)), "_deal", "left")
        .transform(
            _with_repaired_amount, "precio", "typical_price", "price_repair", tolerance
        )
        .transform(
            _with_repaired_amount, "expensas", "typical_fee", "fee_repair", tolerance
        )
        .select(
            "id",
            "url",
            "tipo_operacion",
            "moneda",
            "currency",
            "ars_per_usd",
            "precio",
            "precio_usd",
            "repaired_precio_usd",
            "price_repair",
            "expensas",
            "expensas_usd",
            "repaired_expensas_usd",
            "fee_repair",
        )
    )

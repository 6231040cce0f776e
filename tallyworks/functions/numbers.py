"""Numeric parsing, exact arithmetic and rounding.

Monetary amounts stay decimal from scan to report, so totals don't depend on row order.
Operands typed ``str`` are SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when, zeroifnull
from pyspark.sql.types import DecimalType

from tallyworks.functions.names import column

# Stay below Spark's maximum precision of 38, at which it reduces the scale of values compared with a total.
MONEY_TYPE = "decimal(30,2)"

_DECIMAL_LITERAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return F.abs(value.cast("double")) < float("inf")


def parse_number(text: Column, *, padded: bool = True) -> Column:
    """Parse a finite ASCII decimal literal as a double, or return null. ``padded`` allows surrounding spaces.

    A plain cast would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal forms.
    """
    padding = " *+" if padded else ""
    value = text.try_cast("double")
    is_literal = text.cast("string").rlike(rf"\A{padding}{_DECIMAL_LITERAL}{padding}\z")
    return when(is_literal & is_finite(value), value)


def parse_code(text: Column) -> Column:
    """Parse an integer code as a double to avoid overflow; null if invalid. ``1``, `` 1`` and ``1.0`` are equal."""
    return when(text.try_cast("double") % 1 == 0, parse_number(text))


def money_sum(amount: str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TYPE})")


def stable_sum(value: Column) -> Column:
    """Sum doubles independently of row order, so equal totals tie in rankings. Return 0 if there are no values.

    Values are summed as decimals. Only those exceeding the decimal's range or scale are summed as doubles.
    """
    decimal_value = value.try_cast("decimal(24,12)")
    is_lossless = decimal_value.cast("double").eqNullSafe(value)
    exact_sum = F.sum(when(is_lossless, decimal_value.cast("decimal(28,12)"))).cast(
        "double"
    )
    return zeroifnull(exact_sum) + zeroifnull(F.sum(when(~is_lossless, value)))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide without rounding, returning null if the denominator is 0. Negative zero is normalized to zero."""
    return expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE)) + 0D"
    )


def percent(numerator: str, denominator: str) -> Column:
    """Return an unrounded percentage, or null if the denominator is 0."""
    return safe_divide(f"100 * ({numerator})", denominator)


def rounded_ratio_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """Return SQL for the exact ratio of counts or amounts, rounded half away from zero; null if the denominator is 0.

    Integer division truncates to one extra digit, which avoids double rounding.
    """
    digits = places + 1
    truncated = f"CAST({numerator} AS DECIMAL(38,4)) * {10**digits} DIV nullif(CAST({denominator} AS DECIMAL(38,4)), 0)"
    return f"round(({truncated}) * {10**-digits:.{digits}f}, {places})"


def rounded_ratio(numerator: str, denominator: str, places: int = 2) -> Column:
    return expr(rounded_ratio_sql(numerator, denominator, places))


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return an exact percentage rounded to two decimal places, or null if the denominator is 0."""
    return rounded_ratio(f"100 * ({numerator})", denominator)


def round_score(score: str, places: int) -> Column:
    """Round a floating-point score half away from zero.

    Floating-point error beyond 12 decimal places is removed first, so a score of nominally 12.345 rounds to 12.35.
    """
    return expr(f"round(CAST({score} AS DECIMAL(38,12)), {places})")


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, for charts and clients without a decimal type."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: column(name).cast("double") for name in decimal_columns}
    )

"""SQL helpers for the DuckDB reference queries that the tests compare the Spark jobs against."""


def rounded_division_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """Return SQL that divides two integers, rounding half away from zero; null if the denominator is 0."""
    dividend = f"CAST({numerator} AS HUGEINT)"
    divisor = f"nullif(CAST({denominator} AS HUGEINT), 0)"
    scaled_quotient = (
        f"(2 * {10**places} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({scaled_quotient}) / {10**places})"


def text(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + value.replace("'", "''") + "'"


def number(raw: str) -> str:
    """Return SQL that parses a finite ASCII decimal literal as a double; null for any other input."""
    is_literal = (
        rf"regexp_full_match({raw}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"(CASE WHEN {is_literal} AND isfinite(TRY_CAST({raw} AS DOUBLE)) THEN TRY_CAST({raw} AS DOUBLE) END)"

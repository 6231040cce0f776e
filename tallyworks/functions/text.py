"""Flags, labels and display formats."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    format_number,
    format_string,
    isnan,
    lit,
    to_json,
    translate,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyworks.functions.names import column, quoted

MISSING_LABEL = "<NA>"


def is_blank_sql(field: StructField) -> str:
    """Return a SQL predicate that matches nulls, empty strings and strings of only Unicode whitespace."""
    if isinstance(field.dataType, StringType):
        return rf"(({quoted(field.name)} RLIKE r'\P{{IsWhite_Space}}') IS NOT TRUE)"
    return f"({quoted(field.name)} IS NULL)"


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only. Full case mapping would conflate values such as sharp s (U+00DF) and ``SS``."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def label(value: Column) -> Column:
    """Cast a value to a string group label, replacing null with ``MISSING_LABEL``."""
    return coalesce(value.cast("string"), lit(MISSING_LABEL))


def comparable_text(field: StructField) -> Column:
    """Serialize a column of any type to strings that are equal exactly when the values are. NaN becomes null."""
    value = column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return when(~isnan(value), value + 0.0).cast("string")
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    if isinstance(field.dataType, TimestampType):
        return unix_micros(value).cast("string")
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return to_json(value)
    return value.cast("string")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, or return null. A plain cast would also accept ``2024``."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def map_values_to_labels(value: Column, mapping: Mapping[object, str]) -> Column:
    """Look up a value's label in a small mapping, returning null for unmapped values."""
    if not mapping:
        return lit(None).cast("string")
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), value
    )


def code_label(code: Column, labels: Sequence[str] = ()) -> Column:
    """Map a zero-based integer code to its label. Codes without a label are formatted as integers."""
    return coalesce(
        map_values_to_labels(
            code, {float(index): text for index, text in enumerate(labels)}
        ),
        when(code.isNull(), MISSING_LABEL),
        code.try_cast("bigint").cast("string"),
        format_string("%.0f", code),
    )


def flags_to_yes_no(df: DataFrame) -> DataFrame:
    """Convert all boolean columns to ``Y`` or ``N``, the flag format used in published reports."""
    boolean_columns = [name for name, dtype in df.dtypes if dtype == "boolean"]
    return df.withColumns(
        {name: when(column(name), "Y").otherwise("N") for name in boolean_columns}
    )


def money_text(amount: Column) -> Column:
    """Format an amount like ``$1,234.50``, regardless of the system locale."""
    return concat(lit("$"), format_number(F.round(amount, 2), 2))


def percent_text(percentage: Column) -> Column:
    """Format a percentage like ``37.50%``, regardless of the system locale."""
    return concat(percentage.cast("decimal(38,2)").cast("string"), lit("%"))

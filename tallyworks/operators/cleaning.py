"""Data cleaning for raw tables whose schema isn't known in advance."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    count,
    lit,
    posexplode,
)
from pyspark.sql.types import StructField

from tallyworks.functions.names import column
from tallyworks.functions.numbers import parse_number
from tallyworks.functions.text import comparable_text
from tallyworks.sources.literals import literal_rows

MIN_NUMERIC_FRACTION = Fraction(9, 10)

_EVIDENCE_SCHEMA = "column_name string, row_count bigint, parsed_count bigint, is_numeric boolean, min_value double, max_value double"


def cast_to_numeric(df: DataFrame, *cols: str) -> DataFrame:
    """Parse the given columns as numbers. Unparseable values become null; no rows are dropped."""
    return df.withColumns({name: parse_number(column(name)) for name in cols})


def convert_numeric_columns(
    df: DataFrame, min_fraction: Fraction = MIN_NUMERIC_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Detect and cast numeric string columns. Return the converted DataFrame and a profile of each string column.

    A column is numeric if at least ``min_fraction`` of all rows, rounded down, parse as numbers; nulls count as failures.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.select(
        posexplode(array(*map(column, string_cols)).cast("array<string>")).alias(
            "position", "value"
        )
    )
    stats_df = (
        cast_to_numeric(unpivoted, "value")
        .groupBy("position")
        .agg(count("*"), count("value"), F.min("value"), F.max("value"))
    )
    stats_by_position = {position: stats for position, *stats in stats_df.collect()}

    profiles, numeric_cols = [], []
    for position, name in enumerate(string_cols):
        row_count, parsed_count, *bounds = stats_by_position.get(
            position, (0, 0, None, None)
        )
        is_numeric = parsed_count >= math.floor(min_fraction * row_count)
        profiles.append(
            (
                name,
                row_count,
                parsed_count,
                is_numeric,
                *(bounds if is_numeric else (None, None)),
            )
        )
        if is_numeric:
            numeric_cols.append(name)
    return cast_to_numeric(df, *numeric_cols), literal_rows(
        df.sparkSession, profiles, _EVIDENCE_SCHEMA
    )


def _is_non_empty(field: StructField) -> Column:
    return coalesce(comparable_text(field) != "", lit(False))


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every value is null, NaN or an empty string."""
    return df.filter(array_contains(array(*map(_is_non_empty, df.schema)), True))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns in which every value is null, NaN or an empty string."""
    non_empty_flags = df.agg(
        *(bool_or(_is_non_empty(field)) for field in df.schema)
    ).first()
    return df.select(
        *(
            column(name)
            for name, has_values in zip(df.columns, non_empty_flags)
            if has_values
        )
    )

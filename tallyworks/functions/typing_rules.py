"""Type inference rules for string columns, ordered from the narrowest type to the widest."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import bool_and, coalesce, lit, when

from tallyworks.functions.numbers import parse_number
from tallyworks.functions.text import parse_iso_date

FALLBACK_TYPE = "string"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

_TYPE_CHECKS = {
    "boolean": lambda text: text.rlike(r"(?i)\A(?:true|false)\z"),
    "int": lambda text: text.rlike(_INTEGER_PATTERN) & text.try_cast("int").isNotNull(),
    "bigint": lambda text: text.rlike(_INTEGER_PATTERN)
    & text.try_cast("bigint").isNotNull(),
    "double": lambda text: parse_number(text, padded=False).isNotNull(),
    "date": lambda text: parse_iso_date(text).isNotNull(),
    "timestamp": lambda text: text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}")
    & text.try_cast("timestamp").isNotNull(),
}

ALL_TYPES = tuple(_TYPE_CHECKS)


def narrowest_type(text: Column, kinds: Sequence[str] = ALL_TYPES) -> Column:
    """Aggregate to the first type that matches every non-null value, or string if none does or there are no values."""
    matches = [
        when(bool_and(when(text.isNotNull(), _TYPE_CHECKS[dtype](text))), dtype)
        for dtype in kinds
    ]
    return coalesce(*matches, lit(FALLBACK_TYPE))

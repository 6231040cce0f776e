"""Helpers for user-supplied column and table names, which may contain any character."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote and escape a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(quoted(name))


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicate names, ignoring case because Spark resolves names case-insensitively."""
    seen: set[str] = set()
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        result.append(candidate)
    return result

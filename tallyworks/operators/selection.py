"""Filters for dashboard selections. An inactive selection adds nothing to the query plan."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyworks.functions.names import column

ALL = "ALL"

# The dashboards use both spellings for their "select all" option.
_WILDCARD_CHOICES = (ALL, "All")

Choice = str | int | float | Collection[str | int | float] | None


def matches_choice(value: Column, choice: Choice) -> Column:
    """Return whether ``value`` is one of the selected values. ``None``, an empty list and ``ALL`` match anything."""
    selected = (
        []
        if choice is None
        else [choice] if isinstance(choice, (str, int, float)) else list(choice)
    )
    return (
        lit(True)
        if not selected or any(item in _WILDCARD_CHOICES for item in selected)
        else value.isin(selected)
    )


def filter_by_choices(df: DataFrame, choices: Mapping[str, Choice]) -> DataFrame:
    """Keep the rows that match the choice for each column; see ``matches_choice``."""
    for name, choice in choices.items():
        df = df.filter(matches_choice(column(name), choice))
    return df


def apply_slicers(df: DataFrame, slicers: Mapping[str, object]) -> DataFrame:
    """Keep the rows that match every slicer: either an exact value or an inclusive ``(low, high)`` tuple.

    A slicer is ignored if it is set to ``ALL`` or its column is missing from ``df``.
    """
    for name, setting in slicers.items():
        if setting not in _WILDCARD_CHOICES and name in df.columns:
            df = df.filter(
                column(name).between(*setting)
                if isinstance(setting, tuple)
                else column(name) == setting
            )
    return df

"""Generic aggregation and sampling for charts, parameterized by the columns to plot."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import NumericType

from tallyworks.functions.names import column
from tallyworks.functions.numbers import is_finite, parse_number, stable_sum
from tallyworks.functions.text import comparable_text, label
from tallyworks.operators.cleaning import convert_numeric_columns
from tallyworks.operators.joins import union_by_name
from tallyworks.operators.ordering import get_top_rows, get_top_rows_per_group
from tallyworks.operators.quantiles import compute_quantiles
from tallyworks.operators.sampling import repeatable_sample
from tallyworks.operators.selection import ALL, apply_slicers

# Limits on series, bars, boxes and points to keep charts readable.
MAX_SERIES = 40
MAX_BAR_SERIES = 12
MAX_BARS = 30
MAX_BOXES = 12
MAX_POINTS = 3000

BOX_PLOT_QUANTILES = {
    "min_value": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "max_value": 1.0,
}


class ScatterChart(NamedTuple):
    """Column names for a scatter chart. ``x`` may be numeric or categorical."""

    x: str
    y: str
    series: str | None = None


def _is_numeric(rows: DataFrame, name: str) -> bool:
    return isinstance(rows.schema[name].dataType, NumericType)


def _filter_finite(rows: DataFrame, *measures: str) -> DataFrame:
    for name in measures:
        if not _is_numeric(rows, name):
            raise TypeError(
                f"The measure {name} must be numeric, not {rows.schema[name].dataType.simpleString()}"
            )
        rows = rows.filter(is_finite(column(name)))
    return rows


def series_label(rows: DataFrame, series: str | None, max_cardinality: int) -> Column:
    """Return the series label column, or the literal ``ALL`` if ``series`` is None or has too many distinct values."""
    if series is not None:
        distinct_df = (
            rows.select(column(series)).filter(column(series).isNotNull()).distinct()
        )
        if distinct_df.limit(max_cardinality + 1).count() <= max_cardinality:
            return label(column(series)).alias("series")
    return lit(ALL).alias("series")


def _ceil_to_double(edge: Fraction) -> float:
    """Return the smallest double whose decimal representation is at least the exact bin edge."""
    nearest = float(edge)
    return (
        nearest
        if Fraction(repr(nearest)) >= edge
        else math.nextafter(nearest, math.inf)
    )


def _assign_bins(
    value: Column, minimum: float | None, maximum: float | None, bins: int
) -> tuple[Column, list[float]]:
    """Return a 1-based bin index expression and the bin edges. The last bin includes the maximum.

    Edges are computed as exact fractions, so a value on an edge is always assigned to the upper bin.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    low, high = (Fraction(repr(bound or 0.0)) for bound in (minimum, maximum))
    edges = [low + (high - low) * step / bins for step in range(bins + 1)]

    def bisect_bins(first: int, last: int) -> Column:
        if first == last:
            return lit(first)
        middle = (first + last) // 2
        is_below_edge = value < _ceil_to_double(edges[middle])
        return when(is_below_edge, bisect_bins(first, middle)).otherwise(
            bisect_bins(middle + 1, last)
        )

    return bisect_bins(1, bins if high > low else 1), list(map(float, edges))


def histogram(
    rows: DataFrame,
    name: str,
    series: str | None = None,
    bins: int = 30,
    slicers: Mapping[str, object] | None = None,
) -> DataFrame:
    """Count the filtered rows per equal-width bin and series, or per value and series for a non-numeric column.

    All series use the same bin edges.
    """
    series_expr = series_label(rows, series, MAX_SERIES)
    filtered_df = apply_slicers(rows, slicers or {})
    if not _is_numeric(rows, name):
        non_null_df = filtered_df.filter(column(name).isNotNull())
        return non_null_df.groupBy(column(name).alias("category"), series_expr).agg(
            expr("count(*) AS entries")
        )

    values_df = _filter_finite(filtered_df, name).select(
        column(name).cast("double").alias("value"), series_expr
    )
    bin_index, edges = _assign_bins(
        col("value"), *values_df.agg(F.min("value"), F.max("value")).first(), bins
    )
    counts_df = values_df.groupBy(bin_index.alias("bin"), "series").agg(
        expr("count(*) AS entries")
    )
    return counts_df.withColumn("edges", lit(edges)).selectExpr(
        "bin", "series", "edges[bin - 1] AS bin_lo", "edges[bin] AS bin_hi", "entries"
    )


def _parse_numeric_columns(rows: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Map each named column that is typed or inferred as numeric to a double expression that is finite or null."""
    if missing_cols := set(names) - set(rows.columns):
        raise ValueError(f"The table has no column {', '.join(sorted(missing_cols))}")
    converted_df, _ = convert_numeric_columns(
        rows.select(*map(column, dict.fromkeys(names)))
    )
    cast_exprs = {
        name: column(name).cast("double") for name in names if _is_numeric(rows, name)
    }
    parsed_exprs = {
        name: parse_number(column(name))
        for name in names
        if _is_numeric(converted_df, name)
    }
    return parsed_exprs | {
        name: when(is_finite(value), value) for name, value in cast_exprs.items()
    }


def column_histograms(
    rows: DataFrame, names: Sequence[str], series: str | None = None, bins: int = 30
) -> DataFrame:
    """Compute histograms for several columns, counting in one pass: by bin if numeric, otherwise by value."""
    names = list(dict.fromkeys(names))
    numeric_exprs = _parse_numeric_columns(rows, names)
    exprs = [
        numeric_exprs.get(name, comparable_text(rows.schema[name])) for name in names
    ]
    values_df = rows.select(series_label(rows, series, MAX_SERIES), *exprs).toDF(
        "series", *map(str, range(len(names)))
    )
    positions = [str(names.index(name)) for name in numeric_exprs]
    ranges = values_df.agg(
        array(*(array(F.min(pos), F.max(pos)) for pos in positions))
    ).first()[0]

    buckets = dict(zip(values_df.columns[1:], map(col, values_df.columns[1:])))
    edges = {}
    for pos, bounds in zip(positions, ranges):
        bin_index, edges[pos] = _assign_bins(col(pos), *bounds, bins)
        buckets[pos] = when(isnotnull(pos), bin_index.cast("string"))
    counts_df = (
        values_df.select(
            "series", posexplode(array(*buckets.values())).alias("place", "bucket")
        )
        .filter("bucket IS NOT NULL")
        .groupBy("place", "bucket", "series")
        .agg(expr("count(*) AS entries"))
    )
    edges_expr = array(*(lit(edges.get(pos)).cast("array<double>") for pos in buckets))[
        col("place")
    ]
    return counts_df.withColumns(
        {"column_name": lit(names)[col("place")], "edges": edges_expr}
    ).selectExpr(
        "column_name",
        "bucket",
        "series",
        "get(edges, try_cast(bucket AS INT) - 1) AS bin_lo",
        "get(edges, try_cast(bucket AS INT)) AS bin_hi",
        "entries",
    )


def sample_scatter_points(
    rows: DataFrame,
    charts: Sequence[ScatterChart],
    cap: int = MAX_POINTS,
    seed: int = 42,
) -> DataFrame:
    """Deterministically sample up to ``cap`` rows with non-null coordinates per chart. Charts are numbered from 1."""
    numeric_exprs = _parse_numeric_columns(
        rows, [name for chart in charts for name in chart if name is not None]
    )
    samples = []
    for chart_no, (x, y, series) in enumerate(charts, start=1):
        if y not in numeric_exprs:
            raise TypeError(f"The measure {y} must be numeric")
        points_df = rows.select(
            numeric_exprs.get(x, lit(None).cast("double")).alias("x_number"),
            when(lit(x not in numeric_exprs), comparable_text(rows.schema[x])).alias(
                "x_text"
            ),
            numeric_exprs[y].alias("y_value"),
            series_label(rows, series, MAX_SERIES),
        ).filter("y_value IS NOT NULL AND (x_number IS NOT NULL OR x_text IS NOT NULL)")
        samples.append(
            repeatable_sample(points_df, cap, seed).select(
                lit(chart_no).alias("chart_no"), "*"
            )
        )
    return union_by_name(samples)


def top_values(
    rows: DataFrame, names: Sequence[str], count: int = MAX_BARS
) -> DataFrame:
    """Find the most frequent values of each named column in one pass. Missing values count as a separate category."""
    counts_df = (
        rows.select(*(label(column(name)).alias(name) for name in names))
        .unpivot([], None, "column_name", "category")
        .groupBy("column_name", "category")
        .agg(expr("count(*) AS entries"))
    )
    return get_top_rows_per_group(
        counts_df, ["column_name"], [desc("entries"), "category"], count, "value_rank"
    )


def leaderboard(
    rows: DataFrame, name: str, count: int, measure: str | None = None
) -> DataFrame:
    """Return ``rank``, value and ``total`` for a column's top non-null values, by row count or sum of ``measure``."""
    total_expr = F.count("*") if measure is None else stable_sum(column(measure))
    totals_df = (
        rows.filter(column(name).isNotNull())
        .groupBy(column(name))
        .agg(total_expr.alias("total"))
    )
    return get_top_rows(totals_df, [desc("total"), column(name)], count, "rank")


def _select_measure_values(
    rows: DataFrame, category: str, measure: str, series: str | None
) -> DataFrame:
    return (
        _filter_finite(rows, measure)
        .filter(column(category).isNotNull())
        .select(
            column(category).cast("string").alias("bucket"),
            series_label(rows, series, MAX_BAR_SERIES),
            column(measure).cast("double").alias("value"),
        )
    )


def category_measures(
    rows: DataFrame,
    category: str,
    measure: str,
    series: str | None = None,
    count: int = MAX_BARS,
) -> DataFrame:
    """Compute the mean and sum of a measure per series for the categories with the most finite values."""
    stats_df = (
        _select_measure_values(rows, category, measure, series)
        .groupBy("bucket", "series")
        .agg(
            expr("count(*) AS entries"),
            expr("avg(value) AS mean_value"),
            expr("sum(value) AS sum_value"),
        )
    )
    # Collect each category's few series into an array before the top-N limit to avoid a second table scan.
    categories_df = stats_df.groupBy("bucket").agg(
        expr("sum(entries) AS frequency"),
        expr("collect_list(struct(series, entries, mean_value, sum_value)) AS cells"),
    )
    return (
        categories_df.orderBy(desc("frequency"), "bucket")
        .limit(count)
        .selectExpr("bucket", "inline(cells)")
    )


def box_statistics(
    rows: DataFrame,
    category: str,
    measure: str,
    series: str | None = None,
    count: int = MAX_BOXES,
) -> DataFrame:
    """Compute the exact five-number summary of a measure per series for the categories with the most finite values."""
    values_df = _select_measure_values(rows, category, measure, series)
    top_df = leaderboard(values_df, "bucket", count).select("bucket")
    return compute_quantiles(
        values_df.join(broadcast(top_df), "bucket", "semi"),
        "value",
        BOX_PLOT_QUANTILES,
        ["bucket", "series"],
    )


def scatter_points(
    rows: DataFrame,
    x: str,
    y: str,
    series: str | None = None,
    cap: int = MAX_POINTS,
    seed: int = 42,
) -> DataFrame:
    """Return rows with finite coordinates, deterministically downsampled to exactly ``cap`` if there are more."""
    names = dict.fromkeys(name for name in (x, y, series) if name is not None)
    return repeatable_sample(
        _filter_finite(rows, x, y).select(*map(column, names)), cap, seed
    )

"""Exact, linearly interpolated quantiles. Spark's built-in ``percentile`` gathers every distinct value in one task."""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from tallyworks.functions.names import column
from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.sources.scratch import materialize

BINS = 4096

# Used by reports that request approximate quantiles.
SKETCH_ACCURACY = 10_000

# Monotonic over all doubles, with NaN greatest, and bounded by +/-2000. No finite logarithm reaches 750.
_LOG_MAGNITUDE_EXPR = (
    "IF(isnan(value), 2000, signum(value) * (least(ln(abs(value)), 750) + 750))"
)


def _compute_bin_positions(binned: DataFrame) -> DataFrame:
    """Return each non-empty bin's ``low`` and ``high`` values and their ``first`` and ``last`` group positions."""
    range_window = Window.partitionBy("group", "start")
    return (
        binned.groupBy("group", "entries", "start", "bin")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("size"),
        )
        .withColumn(
            "last", col("start") + F.sum("size").over(range_window.orderBy("bin")) - 1
        )
        .withColumn("first", expr("last - size + 1"))
        .withColumn("entries", coalesce("entries", F.sum("size").over(range_window)))
    )


def _subdivide_bins(
    values: DataFrame, unresolved_bins: DataFrame, bins: int
) -> DataFrame:
    """Assign the values in each unresolved bin to ``bins`` equal-width sub-bins. Few bins per group are unresolved."""
    ranges = expr("collect_list(struct(first AS start, low, high)) AS ranges")
    return (
        lookup_join(
            values,
            materialize(unresolved_bins.groupBy("group", "entries").agg(ranges)),
            "group",
        )
        .selectExpr("group", "entries", "value", "inline(ranges)")
        .filter("value BETWEEN low AND high")
        .withColumn("bin", expr(f"floor((value - low) / (high - low) * {bins})"))
    )


def _select_bins(values: DataFrame, positions: Sequence[str], bins: int) -> DataFrame:
    """For each integer position in a ``group``, find a bin that starts or ends there or has one distinct value."""
    contains_target = " OR ".join(
        f"{position} BETWEEN first AND last" for position in positions
    )
    has_interior_target = " OR ".join(
        f"{position} BETWEEN first + 1 AND last - 1" for position in positions
    )
    is_unresolved = expr(f"low < high AND ({has_interior_target})")
    resolved_bins = []
    initial_bin = f"floor({_LOG_MAGNITUDE_EXPR} * {math.isqrt(bins)}) AS bin"
    binned = values.selectExpr(
        "*", "CAST(NULL AS BIGINT) AS entries", "0L AS start", initial_bin
    )
    while True:
        target_bins = materialize(
            _compute_bin_positions(binned).filter(contains_target)
        )
        resolved_bins.append(target_bins.filter(~is_unresolved))
        if target_bins.filter(is_unresolved).isEmpty():
            return union_by_name(resolved_bins)
        binned = _subdivide_bins(values, target_bins.filter(is_unresolved), bins)


def compute_quantiles(
    rows: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    bins: int = BINS,
) -> DataFrame:
    """Return each group's non-null count, ``entries``, and each named quantile, at position ``p * (entries - 1)``.

    Histograms are refined as in ``compute_money_percentiles``, but for all groups at once and without collecting to
    the driver. The values are never sorted, and a task sees only a group's bin counts, however large the group is.
    """
    keys = {f"key_{index}": name for index, name in enumerate(by)}
    group = struct(
        lit(0).alias("all"), *(column(name).alias(key) for key, name in keys.items())
    )
    values = rows.select(
        group.alias("group"), column(value).cast("double").alias("value")
    ).filter("value IS NOT NULL")
    positions = {
        name: f"{probability!r}BD * (entries - 1)"
        for name, probability in probabilities.items()
    }
    neighbours = {
        name: [f"floor({position})", f"ceil({position})"]
        for name, position in positions.items()
    }

    def interpolate(name: str) -> Column:
        value_at = "max(CASE WHEN {0} = first THEN low WHEN {0} BETWEEN first AND last THEN high END)"
        lower, upper = map(value_at.format, neighbours[name])
        interpolated = f"{lower} + CAST(max({positions[name]} % 1) AS DOUBLE) * ({upper} - {lower})"
        return expr(f"IF({lower} = {upper}, {lower}, {interpolated})").alias(name)

    selected_bins = _select_bins(
        values, [position for pair in neighbours.values() for position in pair], bins
    )
    return selected_bins.groupBy(
        *(col(f"group.{key}").alias(name) for key, name in keys.items())
    ).agg(F.max("entries").alias("entries"), *map(interpolate, probabilities))


class _Bin(NamedTuple):
    """A histogram bin's minimum, maximum and value count."""

    low: Decimal
    high: Decimal
    size: int


def _compute_histograms(
    rows: DataFrame, bin_exprs: Mapping[str, Column]
) -> dict[str, list[_Bin]]:
    """Compute each column's non-empty bins, in ascending order, in one pass. Values with a null bin are skipped."""
    structs = [
        struct(
            lit(col_index).alias("place"),
            bin_expr.alias("bin"),
            column(name).alias("value"),
        )
        for col_index, (name, bin_expr) in enumerate(bin_exprs.items())
    ]
    binned = (
        rows.select(inline(array(*structs)))
        .filter("bin IS NOT NULL")
        .groupBy("place", "bin")
    )
    histograms: list[list[_Bin]] = [[] for _ in structs]
    for col_index, _, *bin_stats in sorted(
        binned.agg(F.min("value"), F.max("value"), count("*")).collect()
    ):
        histograms[col_index].append(_Bin(*bin_stats))
    return dict(zip(bin_exprs, histograms))


def _narrow_to_position(bins: list[_Bin], position: Decimal) -> tuple[_Bin, Decimal]:
    """Return the bin containing ``position`` and the offset within it. A gap between bins yields a two-value bin."""
    starts = list(accumulate((bin_.size for bin_ in bins), initial=0))
    lower, upper = (
        bisect_right(starts, round_fn(position)) - 1
        for round_fn in (math.floor, math.ceil)
    )
    if lower < upper:
        return _Bin(bins[lower].high, bins[upper].low, 2), position % 1
    return bins[lower], position - starts[lower]


def compute_money_percentiles(
    rows: DataFrame, amount_cols: Sequence[str], probability: float, bins: int = BINS
) -> dict[str, Decimal]:
    """Compute one exact, table-wide percentile per decimal or integer column, to six places, or 0 if it has no values.

    Uses histogram-based selection instead of a sort. Each pass over ``rows`` counts values per bin, and the next
    refines only the bin containing the percentile, until both neighbouring values are known. The initial bins are
    logarithmic and need no bounds. Each later pass narrows the range by a factor of ``bins``, so two passes usually
    suffice. Only bin summaries are shuffled or collected.
    """
    log_scaled = {
        name: signum(column(name)) * log1p(F.abs(column(name))) for name in amount_cols
    }
    bin_exprs = {
        name: floor(value * math.isqrt(bins)) for name, value in log_scaled.items()
    }
    percentiles = dict.fromkeys(amount_cols, Decimal(0))
    positions = {}
    with localcontext(prec=80):
        while bin_exprs:
            histograms, bin_exprs = _compute_histograms(rows, bin_exprs), {}
            for name, histogram in histograms.items():
                if not histogram:
                    continue
                global_pos = Decimal(repr(probability)) * (
                    sum(bin_.size for bin_ in histogram) - 1
                )
                (low, high, size), positions[name] = _narrow_to_position(
                    histogram, positions.get(name, global_pos)
                )
                if low == high or size == 2 or positions[name] in (0, size - 1):
                    percentiles[name] = low + (high - low) * positions[name] / max(
                        size - 1, 1
                    )
                else:
                    normalized = (column(name) - low).cast("double") / float(high - low)
                    bin_exprs[name] = when(
                        column(name).between(low, high), floor(normalized * bins)
                    )
        return {name: round(value, 6) for name, value in percentiles.items()}

"""Cycle count scheduling, weekly performance and reconciliation of inventory adjustments against counts."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    explode,
    expr,
    get,
    isnull,
    lit,
    map_from_arrays,
    trunc,
    unix_date,
    zeroifnull,
)

from tallyworks.functions.numbers import rounded_percent
from tallyworks.functions.text import label
from tallyworks.inventory.counting import cycle_count_indicators
from tallyworks.inventory.policy import COUNT_FREQUENCIES
from tallyworks.inventory.positions import PAIR_KEYS
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import with_running_sums
from tallyworks.operators.selection import ALL
from tallyworks.sources.scratch import materialize

PLAN_DAYS = 91

# Days between consecutive counts, in the order of COUNT_FREQUENCIES.
COUNT_INTERVAL_DAYS = (7, 14, 30, 91)

TRAILING_WEEKS = 4

_IS_COMPLETED_SQL = "completed_flag IN ('Y', 'y')"

_WEEKLY_COUNT_COLUMNS = {
    "scheduled_counts": "count_records",
    "completed_counts": "completed_count",
    "recounts": "recount_count",
    "variance_counts": "IF(found <> 0, 1, 0)",
    "net_variance_qty": "found",
    "absolute_variance_qty": "abs(found)",
}


def build_count_schedule(
    scores: DataFrame,
    counts: DataFrame,
    as_of: Column,
    days: int,
    intervals: Sequence[int],
) -> DataFrame:
    """Schedule counts of scored SKU-location pairs for ``days`` after ``as_of``, ranked by priority per day and zone.

    A pair that was never counted, or whose next count was due by ``as_of``, is overdue and starts on the first day.
    """
    if len(intervals) != len(COUNT_FREQUENCIES) or min(days, *intervals) < 1:
        raise ValueError(
            f"A plan needs a positive length and a positive interval for each of {COUNT_FREQUENCIES}"
        )
    completed_counts = counts.withColumn("as_of", as_of).filter(
        f"{_IS_COMPLETED_SQL} AND count_date <= as_of"
    )
    last_counts = completed_counts.groupBy(*PAIR_KEYS).agg(
        F.max("count_date").alias("last_count_date")
    )
    frequency_position = array_position(
        lit(list(COUNT_FREQUENCIES)), col("recommended_count_frequency")
    )
    columns = [
        *PAIR_KEYS,
        "planned_date",
        "zone",
        "recommended_count_frequency",
        "last_count_date",
        "overdue",
    ]
    schedule = (
        scores.join(last_counts, PAIR_KEYS, "left")
        .withColumns(
            {"as_of": as_of, "step": get(lit(list(intervals)), frequency_position - 1)}
        )
        .withColumn("due_in", expr("datediff(last_count_date, as_of) + step"))
        .withColumns(
            {
                "overdue": expr("coalesce(due_in <= 0, true)"),
                "first": expr("greatest(due_in, 1)"),
            }
        )
        .filter(f"first <= {days:d}")
        .withColumn("day", expr(f"explode(sequence(first, {days:d}, step))"))
        .withColumn("planned_date", expr("date_add(as_of, day)"))
        .select(*columns, "ranking_score")
    )
    sort_order = [desc("ranking_score"), *PAIR_KEYS]
    ranked = with_running_sums(
        schedule, sort_order, {"visit_order": lit(1)}, within=["planned_date", "zone"]
    )
    return ranked.select(*columns, "visit_order")


def weekly_performance(counts: DataFrame) -> DataFrame:
    """Compute weekly completion, recount and variance metrics by zone, location and team, plus a warehouse total.

    ``trailing_variance_pct`` is the percentage of completed counts with a variance over a rolling four-week window.
    """
    dimensions = {
        name: label(col(name)) for name in ("zone", "location", "counter_team")
    } | {"total": lit(ALL)}
    indicators = cycle_count_indicators(
        counts.filter("count_date IS NOT NULL"),
        "count_date",
        "zone",
        "counter_team",
        "variance_qty",
    )
    week_start = trunc("count_date", "week").alias("week_start")
    weekly_totals = (
        indicators.withColumn(
            "found", expr("completed_count * coalesce(variance_qty, 0L)")
        )
        .select(
            "*",
            explode(
                map_from_arrays(lit(list(dimensions)), array(*dimensions.values()))
            ),
        )
        .groupBy(expr("key AS dimension"), expr("value AS member"), week_start)
        .agg(
            *(
                expr(f"sum({metric_sql}) AS {name}")
                for name, metric_sql in _WEEKLY_COUNT_COLUMNS.items()
            )
        )
    )
    week_window = Window.partitionBy("dimension", "member").orderBy(
        unix_date("week_start")
    )
    rolling_window = week_window.rangeBetween(-7 * (TRAILING_WEEKS - 1), 0)
    rates = {
        "completion_pct": ("completed_counts", "scheduled_counts"),
        "recount_rate_pct": ("recounts", "completed_counts"),
        "trailing_variance_pct": ("recent_variance_counts", "recent_completed_counts"),
    }
    rolling_sums = {
        f"recent_{name}": F.sum(name).over(rolling_window)
        for name in ("variance_counts", "completed_counts")
    }
    return weekly_totals.withColumns(rolling_sums).select(
        *weekly_totals.columns,
        *(
            zeroifnull(rounded_percent(*terms)).alias(name)
            for name, terms in rates.items()
        ),
    )


def adjustment_review(
    movements: DataFrame,
    products: DataFrame,
    counts: DataFrame,
    threshold: Decimal,
    lookback_days: int,
) -> DataFrame:
    """Reconcile adjustments valued above ``threshold``, or of unknown value, with recent counts of their SKU-location.

    An adjustment is ``confirmed`` if a completed, recounted cycle count's variance equals its quantity, ignoring sign.
    """
    if lookback_days < 0:
        raise ValueError("The days to look back can't be negative")
    unit_costs = products.groupBy("sku").agg(F.max("unit_cost").alias("unit_cost"))
    adjustments = materialize(
        lookup_join(
            movements.filter("transaction_type = 'ADJUSTMENT'"),
            unit_costs,
            "sku",
            "left",
        )
        .withColumn("size", expr("abs(CAST(quantity AS BIGINT))"))
        .withColumn("adjustment_value", expr("size * unit_cost"))
        .filter(isnull("adjustment_value") | (col("adjustment_value") > threshold))
        .select(
            "transaction_id",
            "transaction_date",
            *PAIR_KEYS,
            "shift",
            "quantity",
            "adjustment_value",
            "size",
        )
    )
    completed_counts = counts.filter(_IS_COMPLETED_SQL).withColumn(
        "size", expr("abs(CAST(variance_qty AS BIGINT))")
    )

    def with_lookback_max(
        df: DataFrame, keys: list[str], name: str, value_sql: str
    ) -> DataFrame:
        """Add the max of ``value_sql`` over recent counts with the same keys. Dates are exploded for an equi-join."""
        daily_max = completed_counts.groupBy(*keys, "count_date").agg(
            expr(f"max({value_sql}) AS {name}")
        )
        dates = expr(
            f"explode(transform(sequence(0, {lookback_days:d}), back -> date_sub(transaction_date, back)))"
        )
        key_dates = (
            adjustments.select(*keys, "transaction_date")
            .distinct()
            .withColumn("count_date", dates)
        )
        lookup = (
            key_dates.join(daily_max, [*keys, "count_date"])
            .groupBy(*keys, "transaction_date")
            .agg(F.max(name).alias(name))
        )
        return lookup_join(
            df, lookup, [*keys, "transaction_date"], "left", keys_from=adjustments
        )

    enriched = with_lookback_max(
        adjustments, PAIR_KEYS, "last_count_date", "count_date"
    )
    reconciled = with_lookback_max(
        enriched,
        [*PAIR_KEYS, "size"],
        "recounted",
        "coalesce(recount_flag IN ('Y', 'y'), false)",
    )
    verdict_sql = """
        CASE WHEN last_count_date IS NULL THEN 'no_count'
             WHEN recounted IS NULL THEN 'quantity_differs'
             WHEN NOT recounted THEN 'not_recounted'
             ELSE 'confirmed'
        END AS verdict"""
    return reconciled.selectExpr(
        *adjustments.drop("size").columns, "last_count_date", verdict_sql
    )

"""Inventory KPIs: operating rates, tier distributions, the KPI summary table and KPI cards."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, zeroifnull

from tallyworks.functions.numbers import MONEY_TYPE, money_sum, percent, rounded_percent
from tallyworks.inventory.counting import cycle_count_indicators
from tallyworks.inventory.policy import COUNT_FREQUENCIES, TIERS
from tallyworks.operators.joins import combine_summaries, union_by_name
from tallyworks.sources.literals import literal_rows

# Shipments with a null date can't be verified, so they don't count as on time.
IS_SHIPPED_SQL = "shipped_qty > 0"
IS_SHIPPED_ON_TIME_SQL = f"{IS_SHIPPED_SQL} AND ship_date <= promised_date"

PERCENT = "percent"
CURRENCY = "currency"
RECORDS = "records"
SKUS = "SKUs"
PAIRS = "SKU/location records"


class Metric(NamedTuple):
    """Definition of a published KPI. ``same_as`` makes it an alias of another metric, for a different audience."""

    name: str
    unit: str
    note: str
    same_as: str | None = None


METRICS = (
    Metric(
        "inventory_accuracy_pct",
        PERCENT,
        "Share of shelf units left after taking off all variance, on all dates.",
    ),
    Metric(
        "adjustment_value",
        CURRENCY,
        "Absolute variance of every snapshot, at that snapshot's cost.",
    ),
    Metric(
        "historical_stockout_observation_rate_pct",
        PERCENT,
        "Share of snapshots in which one bin alone was short.",
    ),
    Metric("replenishment_sku_count", SKUS, "Skus in the replenishment queue."),
    Metric("count_priority_sku_location_count", PAIRS, "Bins in the count queue."),
    *(
        Metric(
            f"replenishment_{tier.lower()}_count",
            SKUS,
            f"Skus whose supply is rated {tier}.",
        )
        for tier in TIERS
    ),
    Metric(
        "replenishment_critical_high_rate_pct",
        PERCENT,
        "Share of skus that need supply now.",
    ),
    *(
        Metric(
            f"count_priority_{tier.lower()}_count",
            PAIRS,
            f"Bins whose records are rated {tier}.",
        )
        for tier in TIERS
    ),
    Metric(
        "count_priority_critical_high_rate_pct",
        PERCENT,
        "Share of bins that need closer counting.",
    ),
    Metric(
        "materiality_p75_inventory_value",
        CURRENCY,
        "Stock value from which a sku is material.",
    ),
    Metric(
        "materiality_p75_adjustment_exposure",
        CURRENCY,
        "Exposure from which a sku is material.",
    ),
    Metric(
        "cycle_count_completion_pct",
        PERCENT,
        "Share of scheduled counts that were carried out.",
    ),
    Metric(
        "recount_rate_pct",
        PERCENT,
        "Share of completed counts that had to be repeated.",
    ),
    Metric(
        "on_time_shipment_rate_pct",
        PERCENT,
        "Share of shipped orders that left by the promised date.",
    ),
    Metric(
        "inventory_value", CURRENCY, "Latest shelf stock at the product master's cost."
    ),
    Metric(
        "replenishment_decision_grain",
        RECORDS,
        "Supply is decided once per sku.",
        "replenishment_sku_count",
    ),
    Metric(
        "cycle_count_decision_grain",
        RECORDS,
        "Counting is decided once per bin.",
        "count_priority_sku_location_count",
    ),
    Metric(
        "current_replenishment_queue_statement",
        SKUS,
        "Skus that buyers should act on today.",
    ),
    *(
        Metric(
            f"{frequency.lower()}_count_priority_statement",
            PAIRS,
            f"Bins to be counted {frequency.lower()}.",
            f"count_priority_{tier.lower()}_count",
        )
        for tier, frequency in zip(TIERS, COUNT_FREQUENCIES)
    ),
    Metric(
        "historical_exposure_statement",
        PERCENT,
        "A view of the past by bin, which says nothing about today's total stock.",
        "historical_stockout_observation_rate_pct",
    ),
)

# Maps each card's column name to its source metric and SQL type.
CARDS = {
    "action_skus": ("current_replenishment_queue_statement", "bigint"),
    "action_sku_rate_pct": ("replenishment_critical_high_rate_pct", MONEY_TYPE),
    "weekly_counts": ("weekly_count_priority_statement", "bigint"),
    "biweekly_counts": ("biweekly_count_priority_statement", "bigint"),
    "inventory_accuracy_pct": ("inventory_accuracy_pct", MONEY_TYPE),
    "adjustment_value": ("adjustment_value", MONEY_TYPE),
    "cycle_count_completion_pct": ("cycle_count_completion_pct", MONEY_TYPE),
    "recount_rate_pct": ("recount_rate_pct", MONEY_TYPE),
    "on_time_shipment_rate_pct": ("on_time_shipment_rate_pct", MONEY_TYPE),
}

CARD_METRICS = [metric for metric in METRICS if metric.name in dict(CARDS.values())]

KPI_COLUMNS = ["metric_name", "metric_value", "metric_unit", "calculation_note"]


def operating_rates(
    variances: DataFrame, cycle_counts: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row with inventory accuracy, adjustment value, and count completion, recount and on-time rates.

    ``variances`` holds the ``positions.variance_totals`` measures for the usable snapshots, at any grain.
    """
    accuracy_metrics = variances.agg(
        rounded_percent(
            "sum(accuracy_base) - sum(absolute_variance)", "sum(accuracy_base)"
        ).alias("inventory_accuracy_pct"),
        money_sum("adjustment_exposure").alias("adjustment_value"),
    )
    count_metrics = cycle_count_indicators(cycle_counts).agg(
        rounded_percent("sum(completed_count)", "sum(count_records)").alias(
            "cycle_count_completion_pct"
        ),
        rounded_percent("sum(recount_count)", "sum(completed_count)").alias(
            "recount_rate_pct"
        ),
    )
    shipment_metrics = orders.agg(
        rounded_percent(
            f"count_if({IS_SHIPPED_ON_TIME_SQL})", f"count_if({IS_SHIPPED_SQL})"
        ).alias("on_time_shipment_rate_pct")
    )
    return combine_summaries(accuracy_metrics, count_metrics, shipment_metrics).fillna(
        0
    )


def _count_by_breakdown(
    queue: DataFrame, breakdowns: Mapping[str, tuple[str, Sequence[str]]]
) -> DataFrame:
    """Count queue rows per breakdown and label in a single pass, including labels with no rows."""
    structs_sql = ", ".join(
        f"named_struct('breakdown', '{breakdown}', 'label', '{label}', 'sort_order', {sort_order},"
        f" 'records', count_if({column} = '{label}'))"
        for breakdown, (column, labels) in breakdowns.items()
        for sort_order, label in enumerate(labels, start=1)
    )
    counts = queue.selectExpr(
        f"array({structs_sql}) AS cells", "count(*) AS total"
    ).selectExpr("inline(cells)", "total")
    return counts.withColumn("share_pct", zeroifnull(percent("records", "total"))).drop(
        "total"
    )


def tier_distribution(sku_tiers: DataFrame, pair_tiers: DataFrame) -> DataFrame:
    """Count both queues by tier and the count queue by frequency. ``sort_order`` runs from most to least severe."""
    pair_breakdowns = {
        "control_tier": ("control_tier", TIERS),
        "count_frequency": ("recommended_count_frequency", COUNT_FREQUENCIES),
    }
    sku_breakdowns = {"replenishment_tier": ("replenishment_tier", TIERS)}
    return union_by_name(
        [
            _count_by_breakdown(sku_tiers, sku_breakdowns),
            _count_by_breakdown(pair_tiers, pair_breakdowns),
        ]
    )


def queue_figures(
    sku_tiers: DataFrame, pair_tiers: DataFrame, thresholds: Mapping[str, Decimal]
) -> DataFrame:
    """Return one row with queue sizes, tier counts, action rates, inventory value and materiality thresholds."""
    replenishment_metrics = sku_tiers.agg(
        expr("count(*) AS replenishment_sku_count"),
        *(
            expr(
                f"count_if(replenishment_tier = '{tier}') AS replenishment_{tier.lower()}_count"
            )
            for tier in TIERS
        ),
        expr("count_if(action_flag) AS current_replenishment_queue_statement"),
        rounded_percent("count_if(action_flag)", "count(*)").alias(
            "replenishment_critical_high_rate_pct"
        ),
        money_sum("inventory_value").alias("inventory_value"),
        lit(thresholds["inventory_value"]).alias("materiality_p75_inventory_value"),
        lit(thresholds["adjustment_exposure"]).alias(
            "materiality_p75_adjustment_exposure"
        ),
    )
    control_metrics = pair_tiers.agg(
        expr("count(*) AS count_priority_sku_location_count"),
        *(
            expr(
                f"count_if(control_tier = '{tier}') AS count_priority_{tier.lower()}_count"
            )
            for tier in TIERS
        ),
        rounded_percent("count_if(count_action_flag)", "count(*)").alias(
            "count_priority_critical_high_rate_pct"
        ),
    )
    return combine_summaries(replenishment_metrics, control_metrics)


def kpi_summary(
    summaries: Sequence[DataFrame], metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Unpivot single-row summaries into one row per metric, in ``metrics`` order and rounded to two decimal places."""
    values_sql = ", ".join(
        f"CAST(coalesce({metric.same_as or metric.name}, 0) AS {MONEY_TYPE})"
        for metric in metrics
    )
    metadata = literal_rows(
        summaries[0].sparkSession,
        [
            (position, metric.name, metric.unit, metric.note)
            for position, metric in enumerate(metrics)
        ],
        "position int, metric_name string, metric_unit string, calculation_note string",
    )
    unpivoted = combine_summaries(*summaries).selectExpr(
        f"posexplode(array({values_sql})) AS (position, metric_value)"
    )
    return (
        unpivoted.join(broadcast(metadata), "position")
        .sortWithinPartitions("position")
        .select(KPI_COLUMNS)
    )


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """Pivot the card metrics of a KPI table into one row. Fails at execution time unless each occurs exactly once."""
    return kpis.selectExpr(
        *(
            f"IF(count_if(metric_name = '{metric_name}') = 1,"
            f" CAST(max(IF(metric_name = '{metric_name}', metric_value, NULL)) AS {data_type}),"
            f" raise_error('The KPI table must hold {metric_name} exactly once')) AS {card_name}"
            for card_name, (metric_name, data_type) in CARDS.items()
        )
    )

"""Replenishment tiers and priorities. Orders have no location, so all decisions use each SKU's total stock."""

from collections.abc import Mapping
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit, zeroifnull

from tallyworks.functions.numbers import (
    safe_divide,
    rounded_percent,
    rounded_ratio,
    round_score,
)
from tallyworks.functions.text import flags_to_yes_no
from tallyworks.inventory.policy import (
    ACTION_TIERS,
    CRITICAL,
    HIGH,
    MAX_SCORE,
    RANKING_DECIMAL_PLACES,
    ROUTINE,
    TIERS,
    WATCH,
    ReplenishmentPolicy,
    TierRule,
    evaluate_tier_rules,
    normalized_score_sql,
)
from tallyworks.inventory.positions import (
    deduplicate_products,
    filter_complete_snapshots,
)
from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.operators.ordering import custom_sort_key, with_rank
from tallyworks.operators.quantiles import compute_money_percentiles

MATERIALITY_MEASURES = ("inventory_value", "adjustment_exposure", "unit_cost")

TIER_RULES = (
    TierRule(
        "total_physical_qty = 0 OR nearly_out",
        CRITICAL,
        "Stock is gone, or will be long before a new order could arrive.",
    ),
    TierRule(
        "safety_stock_trigger AND lead_time_trigger AND materiality_flag",
        CRITICAL,
        "A material item is down to its safety stock and won't outlast its lead time.",
    ),
    TierRule(
        "reorder_point_trigger AND lead_time_trigger",
        HIGH,
        "Stock is down to the reorder point and won't outlast the lead time.",
    ),
    TierRule(
        "reorder_point_trigger OR lead_time_trigger OR (materiality_flag AND adjustment_exposure > 0)",
        WATCH,
        "One supply signal has fired, or the records of a material item have been wrong.",
    ),
    TierRule("true", ROUTINE, "Supply is comfortable and nothing calls for attention."),
)

STOCKOUT_REASON = (
    "Stock over all locations was compared with the reorder point and the lead time."
)
STOCKOUT_ACTION = "Confirm what is on its way and bring the next delivery forward."

QUEUE_COLUMNS = (
    "priority_rank sku product_name category supplier location_count total_system_qty total_physical_qty "
    "total_quantity_variance total_absolute_quantity_variance unit_cost inventory_value adjustment_exposure "
    "average_daily_demand days_of_supply reorder_point safety_stock lead_time_days reorder_point_trigger "
    "safety_stock_trigger lead_time_trigger materiality_flag replenishment_tier replenishment_reason action_flag "
    "priority_score"
).split()

STOCKOUT_COLUMNS = (
    "priority_rank sku product_name category supplier total_physical_qty average_daily_demand days_of_supply "
    "reorder_point safety_stock lead_time_days materiality_flag replenishment_tier replenishment_reason action_flag "
    "stockout_risk_reason recommended_action"
).split()

_TRIGGER_COLUMNS = (
    "sku average_daily_demand days_of_supply reorder_point_trigger safety_stock_trigger lead_time_trigger "
    "materiality_flag"
).split()

_STRICT_COLUMNS = (
    "sku total_physical_qty total_absolute_quantity_variance unit_cost inventory_value adjustment_exposure "
    "average_daily_demand days_of_supply materiality_flag replenishment_tier"
).split()


def _days_of_supply_at_most_sql(
    stock_qty: str, max_days: str, policy: ReplenishmentPolicy
) -> str:
    """Build a SQL predicate for days of supply <= ``max_days``, cross-multiplied to avoid rounding errors."""
    surplus = f"CAST({stock_qty} AS DECIMAL(19,0)) * period.days - {max_days} * CAST(ordered_total AS DECIMAL(19,0))"
    no_demand_condition = "false" if policy.idle_is_unknown else f"0 <= {max_days}"
    return f"IF(ordered_total = 0, {no_demand_condition}, sign({surplus}) * sign(ordered_total) <= 0)"


def sku_supply(
    positions: DataFrame, orders: DataFrame, period: Column, policy: ReplenishmentPolicy
) -> DataFrame:
    """Add demand, days of supply and trigger flags. Daily demand averages all orders over the snapshot period."""
    demand = orders.groupBy("sku").agg(
        expr("coalesce(sum(ordered_qty), 0) AS ordered_total")
    )
    joined = positions.join(demand, "sku", "left").withColumns(
        {
            "has_orders": expr("ordered_total IS NOT NULL"),
            "ordered_total": zeroifnull("ordered_total"),
            "period": period,
        }
    )
    days_of_supply = safe_divide("total_physical_qty * period.days", "ordered_total")
    critical_days = f"{policy.critical_lead_time_share} * lead_time_days"
    return joined.withColumns(
        {
            "average_daily_demand": safe_divide("ordered_total", "period.days"),
            "days_of_supply": (
                days_of_supply if policy.idle_is_unknown else zeroifnull(days_of_supply)
            ),
            "reorder_point_trigger": expr("total_physical_qty <= reorder_point"),
            "safety_stock_trigger": expr("total_physical_qty <= safety_stock"),
            "lead_time_trigger": expr(
                _days_of_supply_at_most_sql(
                    "total_physical_qty", "lead_time_days", policy
                )
            ),
            "nearly_out": expr(
                _days_of_supply_at_most_sql("total_physical_qty", critical_days, policy)
            ),
        }
    )


def strict_supply(
    positions: DataFrame, orders: DataFrame, period: Column, policy: ReplenishmentPolicy
) -> DataFrame:
    """Compute the strict variant of ``sku_supply``: only SKUs with orders, at snapshot cost, with all-time variance."""
    supply = sku_supply(
        positions, orders, period, replace(policy, idle_is_unknown=True)
    )
    return supply.filter("has_orders").withColumns(
        {
            "unit_cost": col("snapshot_cost"),
            "inventory_value": col("snapshot_value"),
            "total_absolute_quantity_variance": col("absolute_variance"),
        }
    )


def materiality_thresholds(
    positions: DataFrame, policy: ReplenishmentPolicy
) -> dict[str, Decimal]:
    """Compute the inventory value, adjustment exposure and unit cost at or above which a SKU is material."""
    return compute_money_percentiles(
        positions, MATERIALITY_MEASURES, policy.materiality_percentile
    )


def with_tiers(supply: DataFrame, thresholds: Mapping[str, Decimal]) -> DataFrame:
    """Add the materiality flag, replenishment tier, tier reason and action flag."""
    is_material = " OR ".join(
        f"{measure} >= {threshold:f}" for measure, threshold in thresholds.items()
    )
    tier, reason = evaluate_tier_rules(TIER_RULES)
    return supply.withColumn("materiality_flag", expr(is_material)).withColumns(
        {
            "replenishment_tier": tier,
            "replenishment_reason": reason,
            "action_flag": tier.isin(*ACTION_TIERS),
        }
    )


def trigger_report(sku_tiers: DataFrame) -> DataFrame:
    """Return each SKU's unrounded daily demand and days of supply, with the four flags that determine its tier."""
    return flags_to_yes_no(sku_tiers.selectExpr(*_TRIGGER_COLUMNS))


def strict_report(sku_tiers: DataFrame) -> DataFrame:
    """Return the strict variant of the queue: tiers and their inputs, unrounded and unranked."""
    return flags_to_yes_no(sku_tiers.selectExpr(*_STRICT_COLUMNS))


def rank_replenishment_queue(
    sku_tiers: DataFrame, policy: ReplenishmentPolicy
) -> DataFrame:
    """Score and rank every SKU. Tiers measure urgency and scores measure impact, so High can outrank Critical."""
    maxima = sku_tiers.selectExpr(
        "struct(max(adjustment_exposure) AS exposure, max(inventory_value) AS value)"
    ).scalar()
    score_components = (
        normalized_score_sql(
            policy.exposure_weight, "adjustment_exposure", "top.exposure"
        ),
        f"IF(reorder_point_trigger OR lead_time_trigger, {policy.trigger_weight}, 0)",
        normalized_score_sql(policy.value_weight, "inventory_value", "top.value"),
    )
    score = f"least({MAX_SCORE}, {' + '.join(score_components)})"
    days_of_supply = rounded_ratio("total_physical_qty * period.days", "ordered_total")
    scored = sku_tiers.withColumn("top", maxima).withColumns(
        {
            "ranking_score": round_score(score, RANKING_DECIMAL_PLACES).cast("double"),
            "priority_score": round_score(score, 2),
            "average_daily_demand": rounded_ratio("ordered_total", "period.days"),
            "days_of_supply": (
                days_of_supply if policy.idle_is_unknown else zeroifnull(days_of_supply)
            ),
        }
    )
    unranked = flags_to_yes_no(scored.selectExpr("ranking_score", *QUEUE_COLUMNS[1:]))
    return with_rank(unranked, [desc("ranking_score"), "sku"], "priority_rank").drop(
        "ranking_score"
    )


def filter_stockout_risks(queue: DataFrame) -> DataFrame:
    """Filter to Critical and High SKUs and add a reason and recommended action, keeping their full-queue ranks."""
    action_columns = {
        "stockout_risk_reason": lit(STOCKOUT_REASON),
        "recommended_action": lit(STOCKOUT_ACTION),
    }
    at_risk_skus = queue.filter(col("replenishment_tier").isin(*ACTION_TIERS))
    return at_risk_skus.withColumns(action_columns).selectExpr(*STOCKOUT_COLUMNS)


def sort_by_urgency(queue: DataFrame) -> DataFrame:
    """Filter to Critical and High SKUs and sort by tier severity, then by ascending days of supply."""
    tier = col("replenishment_tier")
    return queue.filter(tier.isin(*ACTION_TIERS)).orderBy(
        custom_sort_key(tier, TIERS), asc_nulls_last("days_of_supply"), "sku"
    )


def historical_stockout_rate(
    snapshots: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    period: Column,
    policy: ReplenishmentPolicy,
) -> DataFrame:
    """Return one row with the share of all bin snapshots that hit the SKU's reorder point or lead time trigger."""
    # A union keeps Spark's size estimate realistic; a join would multiply the two sizes and prevent a broadcast.
    sku_policies = (
        union_by_name(
            [deduplicate_products(products), orders.select("sku", "ordered_qty")]
        )
        .groupBy("sku")
        .agg(
            expr("max(reorder_point) AS reorder_point"),
            expr("max(lead_time_days) AS lead_time_days"),
            expr("coalesce(sum(ordered_qty), 0) AS ordered_total"),
        )
        .filter("reorder_point IS NOT NULL")
    )
    stock_levels = (
        filter_complete_snapshots(snapshots)
        .groupBy("sku", "physical_qty")
        .agg(expr("count(*) AS snapshots"))
    )
    is_low_stock = f"physical_qty <= reorder_point OR {_days_of_supply_at_most_sql('physical_qty', 'lead_time_days', policy)}"
    observation_counts = (
        lookup_join(stock_levels, sku_policies, "sku", store_rows=True)
        .withColumn("period", period)
        .selectExpr(
            "coalesce(sum(snapshots), 0) AS observations",
            f"coalesce(sum(IF({is_low_stock}, snapshots, 0)), 0) AS triggered_observations",
        )
    )
    rate = zeroifnull(rounded_percent("triggered_observations", "observations"))
    return observation_counts.withColumn(
        "historical_stockout_observation_rate_pct", rate
    )

"""Inventory report queries, each computed from a directory of source tables using the default policies."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.numbers import decimals_to_doubles
from tallyworks.inventory import (
    count_planning,
    counting,
    demand,
    insights,
    kpis,
    movements,
    positions,
    replenishment,
    timelines,
)
from tallyworks.inventory.analysis import InventoryAnalysis
from tallyworks.inventory.policy import ReplenishmentPolicy
from tallyworks.sources.scratch import materialize, scratch_path
from tallyworks.sources.store import TableStore
from tallyworks.sources.tables import open_tables


def _build_analysis(spark: SparkSession, data_dir: str) -> InventoryAnalysis:
    return InventoryAnalysis(open_tables(spark, data_dir))


def _build_sku_analysis(spark: SparkSession, data_dir: str) -> InventoryAnalysis:
    return InventoryAnalysis(open_tables(spark, data_dir), skus_only=True)


def _materiality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _build_sku_analysis(spark, data_dir).sku_positions.selectExpr(
            *replenishment.MATERIALITY_MEASURES
        )
    )


def pair_variance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance event count, adjustment exposure and latest stock for each SKU and location."""
    return decimals_to_doubles(
        positions.variance_history_report(_build_analysis(spark, data_dir).pairs)
    )


def sku_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's current stock, value and cumulative adjustment exposure across all locations."""
    return decimals_to_doubles(
        _build_sku_analysis(spark, data_dir).sku_positions.selectExpr(
            *positions.POSITION_COLUMNS
        )
    )


def sku_supply_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's daily demand, days of supply and the flags that determine its replenishment tier."""
    return replenishment.trigger_report(_build_sku_analysis(spark, data_dir).sku_tiers)


def replenishment_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work queue for buyers, with a replenishment tier, priority score and rank for every SKU."""
    return decimals_to_doubles(_build_sku_analysis(spark, data_dir).replenishment_queue)


def stockout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Critical and High SKUs in the replenishment queue, with a recommended action."""
    return decimals_to_doubles(_build_sku_analysis(spark, data_dir).stockout_report)


def replenishment_tier_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replenishment tiers at snapshot cost for SKUs with orders only, so idle stock is never rated Critical."""
    return decimals_to_doubles(
        _build_sku_analysis(spark, data_dir).strict_replenishment_queue
    )


def historical_stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of snapshots in which bin-level stock hit the SKU's reorder point or lead time trigger."""
    return decimals_to_doubles(
        _build_analysis(spark, data_dir).historical_stockout_rate
    )


def pair_count_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of scheduled counts, completed counts, recounts and movements per SKU and location."""
    tables = open_tables(spark, data_dir)
    return counting.pair_activity(tables["cycle_counts"], tables["stock_transactions"])


def pair_control_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control tier and recommended count frequency for each SKU and location."""
    return counting.control_tier_report(_build_analysis(spark, data_dir).pair_tiers)


def cycle_count_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle count work queue, with a control tier, priority score and rank for every SKU and location."""
    return decimals_to_doubles(_build_analysis(spark, data_dir).count_queue)


def control_tier_p75(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control tiers for bins with counts and movements, with High exposure starting at the 75th percentile."""
    return decimals_to_doubles(_build_analysis(spark, data_dir).strict_count_queue)


def top_count_priorities(
    spark: SparkSession, data_dir: str, count: int = counting.TOP_PRIORITY_LIMIT
) -> DataFrame:
    """Return the top ``count`` rows of the cycle count queue, formatted for a management report."""
    top_pairs = counting.rank_count_queue(
        _build_analysis(spark, data_dir).pair_scores, first=count
    )
    return decimals_to_doubles(counting.top_priorities(top_pairs, count))


def location_variance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by adjustment exposure, with their accuracy, recounts and transaction volume."""
    return decimals_to_doubles(_build_analysis(spark, data_dir).location_summary)


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations with positive adjustment exposure, highest first."""
    return decimals_to_doubles(
        counting.hotspots(_build_analysis(spark, data_dir).location_summary)
    )


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier distribution of both queues and the cycle count workload by frequency."""
    return kpis.tier_distribution(
        *_build_analysis(spark, data_dir).build("sku_tiers", "pair_tiers")
    )


def operating_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with inventory accuracy, adjustment value, and count completion, recount and on-time rates."""
    tables = open_tables(spark, data_dir)
    variances = positions.variance_totals(tables["inventory_snapshot"], "sku")
    usable_variances = variances.join(
        positions.distinct_skus(tables["product_master"]), "sku"
    )
    return decimals_to_doubles(
        kpis.operating_rates(
            usable_variances, tables["cycle_counts"], tables["demand_orders"]
        )
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inventory KPIs in long format, with a name, value, unit and calculation note per metric."""
    return decimals_to_doubles(_build_analysis(spark, data_dir).kpi_summary)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine headline KPIs as a single row."""
    return decimals_to_doubles(_build_analysis(spark, data_dir).kpi_cards)


def stock_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each bin's stock balance forward through its picks and receipts, reporting unmet demand."""
    tables = open_tables(spark, data_dir)
    return timelines.roll_forward(
        tables["inventory_snapshot"], tables["stock_transactions"]
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bin's stockout episodes and their recovery times."""
    return timelines.stockout_episodes(
        open_tables(spark, data_dir)["inventory_snapshot"]
    )


def movement_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock movements by transaction type."""
    return movements.movement_mix(open_tables(spark, data_dir)["stock_transactions"])


def adjustments_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of stock adjustments for each shift and zone."""
    tables = open_tables(spark, data_dir)
    return decimals_to_doubles(
        movements.adjustments_by_shift(
            tables["stock_transactions"], tables["product_master"]
        )
    )


def transfer_location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations connected by chains of transfers, which should be counted and investigated together."""
    return movements.transfer_groups(open_tables(spark, data_dir)["stock_transactions"])


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's turnover (shipped value divided by average inventory value) for the snapshot period."""
    analysis = _build_analysis(spark, data_dir)
    return decimals_to_doubles(
        insights.turnover(analysis.snapshots, analysis.products, analysis.orders)
    )


def slow_moving_stock(
    spark: SparkSession,
    data_dir: str,
    slow_after_days: int = 90,
    overstocked_above_days: int = 365,
) -> DataFrame:
    """Return obsolete, slow-moving and overstocked SKUs with their inventory value."""
    analysis = _build_sku_analysis(spark, data_dir)
    slow_movers = insights.slow_movers(
        analysis.supply, analysis.movements, slow_after_days, overstocked_above_days
    )
    return decimals_to_doubles(slow_movers)


def variance_by_category_and_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjustment value and accuracy by product category and zone, with subtotals."""
    analysis = _build_analysis(spark, data_dir)
    return decimals_to_doubles(
        insights.variance_by_category_and_zone(analysis.snapshots, analysis.products)
    )


def value_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU counts and monetary totals for each combination of high or low value and risk."""
    measures = _materiality_measures(spark, data_dir)
    thresholds = replenishment.materiality_thresholds(measures, ReplenishmentPolicy())
    return decimals_to_doubles(insights.value_risk_segments(measures, thresholds))


def exposure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by descending adjustment value with cumulative shares, flagging the top 20% for weekly counting."""
    analysis = _build_analysis(spark, data_dir)
    return decimals_to_doubles(
        insights.exposure_pareto(analysis.snapshots, analysis.products)
    )


def supplier_service_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare suppliers by the fill rate and on-time rate of customer orders for their SKUs."""
    tables = open_tables(spark, data_dir)
    return insights.supplier_scorecard(
        tables["demand_orders"], tables["product_master"]
    )


def approx_materiality_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the three materiality thresholds with a quantile sketch and count the SKUs at or above each."""
    measures = _materiality_measures(spark, data_dir)
    return insights.estimate_materiality_thresholds(
        measures, ReplenishmentPolicy().materiality_percentile
    )


def approx_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of bin stock value for each zone and month."""
    return insights.estimate_stock_quartiles(
        open_tables(spark, data_dir)["inventory_snapshot"]
    )


def cycle_count_schedule(
    spark: SparkSession,
    data_dir: str,
    plan_days: int = count_planning.PLAN_DAYS,
    intervals: Sequence[int] = count_planning.COUNT_INTERVAL_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the cycle count schedule and write it to ``count_plan``, sorted by date, zone and visit order."""
    analysis = _build_analysis(spark, data_dir)
    as_of = analysis.period["last_day"]
    plan = count_planning.build_count_schedule(
        analysis.pair_scores, analysis.counts, as_of, plan_days, intervals
    )
    store = TableStore(spark, output_dir or scratch_path(spark, "plan"))
    store.write(
        replace={"count_plan": plan.orderBy("planned_date", "zone", "visit_order")}
    )
    return store["count_plan"]


def cycle_count_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly count completion, recounts and detected variance, overall and by zone, location and team."""
    return decimals_to_doubles(
        count_planning.weekly_performance(open_tables(spark, data_dir)["cycle_counts"])
    )


def adjustment_approval_review(
    spark: SparkSession,
    data_dir: str,
    threshold: Decimal = Decimal(100),
    look_back_days: int = 7,
) -> DataFrame:
    """Return large stock adjustments and whether each is supported by a recent count and recount."""
    tables = open_tables(spark, data_dir)
    sources = (
        tables[name]
        for name in ("stock_transactions", "product_master", "cycle_counts")
    )
    return decimals_to_doubles(
        count_planning.adjustment_review(*sources, threshold, look_back_days)
    )


def demand_trend_risk(
    spark: SparkSession, data_dir: str, recent_days: int = demand.RECENT_DAYS
) -> DataFrame:
    """Return each SKU's demand trend and tier, flagging lower-tier SKUs that risk a stockout at recent demand."""
    analysis = _build_sku_analysis(spark, data_dir)
    period = analysis.supply.selectExpr("max(period)").scalar()
    return decimals_to_doubles(
        demand.trend_risk(analysis.sku_tiers, analysis.orders, period, recent_days)
    )


def reorder_policy_review(
    spark: SparkSession, data_dir: str, service_factor: float = demand.SERVICE_FACTOR
) -> DataFrame:
    """Return each SKU's required safety stock and reorder point for a service level, with the capital impact."""
    analysis = _build_analysis(spark, data_dir)
    review = demand.policy_review(
        analysis.sku_positions, analysis.orders, analysis.period, service_factor
    )
    return decimals_to_doubles(review)


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of unshipped and overdue customer orders by segment."""
    return demand.daily_backlog(open_tables(spark, data_dir)["demand_orders"])

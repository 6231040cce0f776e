"""Check that each report expressible in SQL matches its reference query on sample and synthetic edge-case data."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from tallyworks.explore import duckdb_sql as explore_sql
from tallyworks.explore import queries as explore
from tallyworks.finance import duckdb_sql as finance_sql
from tallyworks.finance import queries as finance
from tallyworks.inventory import duckdb_sql as inventory_sql
from tallyworks.inventory import queries as inventory
from tallyworks.plans import duckdb_sql as plans_sql
from tallyworks.plans import queries as plans
from tallyworks.quality import duckdb_sql as quality_sql
from tallyworks.quality import queries as quality
from tallyworks.session import derived_session
from tallyworks.uploads import duckdb_sql as uploads_sql
from tallyworks.uploads import queries as uploads
from tests.support import assert_matches_sql, plan_of

STATEMENTS = {
    inventory.pair_variance_history: inventory_sql.PAIR_VARIANCE_HISTORY,
    inventory.sku_position: inventory_sql.SKU_POSITION,
    inventory.sku_supply_triggers: inventory_sql.SKU_SUPPLY_TRIGGERS,
    inventory.replenishment_queue: inventory_sql.REPLENISHMENT_QUEUE,
    inventory.stockout_report: inventory_sql.STOCKOUT_REPORT,
    inventory.replenishment_tier_strict: inventory_sql.REPLENISHMENT_TIER_STRICT,
    inventory.historical_stockout_rate: inventory_sql.HISTORICAL_STOCKOUT_RATE,
    inventory.pair_count_activity: inventory_sql.PAIR_COUNT_ACTIVITY,
    inventory.pair_control_tier: inventory_sql.PAIR_CONTROL_TIER,
    inventory.cycle_count_queue: inventory_sql.CYCLE_COUNT_QUEUE,
    inventory.control_tier_p75: inventory_sql.CONTROL_TIER_P75,
    inventory.top_count_priorities: inventory_sql.TOP_COUNT_PRIORITIES,
    inventory.location_variance_summary: inventory_sql.LOCATION_VARIANCE_SUMMARY,
    inventory.location_hotspots: inventory_sql.LOCATION_HOTSPOTS,
    inventory.tier_distribution: inventory_sql.TIER_DISTRIBUTION,
    inventory.operating_rates: inventory_sql.OPERATING_RATES,
    inventory.kpi_summary: inventory_sql.KPI_SUMMARY,
    inventory.kpi_cards: inventory_sql.KPI_CARDS,
    inventory.stock_roll_forward: inventory_sql.STOCK_ROLL_FORWARD,
    inventory.stockout_episodes: inventory_sql.STOCKOUT_EPISODES,
    inventory.movement_mix: inventory_sql.MOVEMENT_MIX,
    inventory.adjustments_by_shift: inventory_sql.ADJUSTMENTS_BY_SHIFT,
    inventory.transfer_location_groups: inventory_sql.TRANSFER_LOCATION_GROUPS,
    inventory.inventory_turnover: inventory_sql.INVENTORY_TURNOVER,
    inventory.slow_moving_stock: inventory_sql.SLOW_MOVING_STOCK,
    inventory.variance_by_category_and_zone: inventory_sql.VARIANCE_BY_CATEGORY_AND_ZONE,
    inventory.value_risk_segments: inventory_sql.VALUE_RISK_SEGMENTS,
    inventory.exposure_pareto: inventory_sql.EXPOSURE_PARETO,
    inventory.supplier_service_scorecard: inventory_sql.SUPPLIER_SERVICE_SCORECARD,
    inventory.cycle_count_schedule: inventory_sql.CYCLE_COUNT_SCHEDULE,
    inventory.cycle_count_performance: inventory_sql.CYCLE_COUNT_PERFORMANCE,
    inventory.adjustment_approval_review: inventory_sql.ADJUSTMENT_APPROVAL_REVIEW,
    inventory.demand_trend_risk: inventory_sql.DEMAND_TREND_RISK,
    inventory.reorder_policy_review: inventory_sql.REORDER_POLICY_REVIEW,
    inventory.daily_order_backlog: inventory_sql.DAILY_ORDER_BACKLOG,
    quality.dq_required_and_unique: quality_sql.REQUIRED_AND_UNIQUE_CHECKS,
    quality.dq_source_rules: quality_sql.SOURCE_RULE_CHECKS,
    quality.dq_output_checks: quality_sql.OUTPUT_CHECKS,
    quality.dq_report: quality_sql.QUALITY_REPORT,
    quality.dq_orphan_skus: quality_sql.ORPHAN_SKUS,
    quality.dq_duplicate_keys: quality_sql.DUPLICATE_KEYS,
    quality.dq_snapshot_gaps: quality_sql.SNAPSHOT_GAPS,
    quality.book_stock_reconciliation: quality_sql.BOOK_STOCK_RECONCILIATION,
    finance.order_economics: finance_sql.ORDER_ECONOMICS,
    finance.revenue_by_month: finance_sql.REVENUE_BY_MONTH,
    finance.revenue_by_region: finance_sql.REVENUE_BY_REGION,
    finance.revenue_by_channel: finance_sql.REVENUE_BY_CHANNEL,
    finance.revenue_breakdown: finance_sql.REVENUE_BREAKDOWN,
    finance.product_performance: finance_sql.PRODUCT_PERFORMANCE,
    finance.revenue_mom: finance_sql.REVENUE_MOM,
    finance.monthly_cash_flow: finance_sql.MONTHLY_CASH_FLOW,
    finance.management_summary: finance_sql.MANAGEMENT_SUMMARY,
    finance.expense_category_share: finance_sql.EXPENSE_CATEGORY_SHARE,
    finance.cash_flow_scenarios: finance_sql.CASH_FLOW_SCENARIOS,
    finance.receivables_aging: finance_sql.RECEIVABLES_AGING,
    finance.receivables_past_due: finance_sql.RECEIVABLES_PAST_DUE,
    finance.customer_aging: finance_sql.CUSTOMER_AGING,
    finance.cost_to_serve: finance_sql.COST_TO_SERVE,
    finance.budget_variance: finance_sql.BUDGET_VARIANCE,
    finance.receivables_month_end: finance_sql.RECEIVABLES_MONTH_END,
    finance.order_receipt_reconciliation: finance_sql.ORDER_RECEIPT_RECONCILIATION,
    finance.sql_over_views: finance_sql.STRONG_REGION_MONTHS,
    explore.table_preview: explore_sql.TABLE_PREVIEW,
    explore.column_profile: explore_sql.COLUMN_PROFILE,
    explore.numeric_column_inference: explore_sql.NUMERIC_COLUMN_INFERENCE,
    explore.slicer_options: explore_sql.SLICER_OPTIONS,
    explore.athlete_dashboard_refresh: explore_sql.ATHLETE_DASHBOARD,
    explore.medal_leaderboard: explore_sql.MEDAL_LEADERBOARD,
    explore.age_histogram: explore_sql.AGE_HISTOGRAM,
    explore.top_values: explore_sql.TOP_VALUES,
    explore.top_category_measures: explore_sql.TOP_CATEGORY_MEASURES,
    explore.box_statistics: explore_sql.BOX_STATISTICS,
    explore.car_dashboard_refresh: explore_sql.CAR_DASHBOARD,
    explore.car_top_makers: explore_sql.CAR_TOP_MAKERS,
    explore.car_spec_points: explore_sql.CAR_SPEC_POINTS,
    explore.patient_slicer_options: explore_sql.PATIENT_SLICER_OPTIONS,
    explore.patient_dashboard_refresh: explore_sql.PATIENT_DASHBOARD,
    explore.patient_decoded_records: explore_sql.PATIENT_DECODED_RECORDS,
    explore.patient_group_means: explore_sql.PATIENT_GROUP_MEANS,
    uploads.order_receipt_view: uploads_sql.ORDER_RECEIPT_VIEW,
    uploads.join_key_evidence: uploads_sql.JOIN_KEY_EVIDENCE,
    plans.inventory_analysis_run: plans_sql.INVENTORY_REPORT_TOTALS,
    plans.inventory_strict_run: plans_sql.STRICT_RUN_SUMMARY,
    plans.inventory_report_package: plans_sql.PACKAGE_VERDICT,
    plans.inventory_source_repair: plans_sql.REPAIR_OUTCOMES,
    plans.action_tracker: plans_sql.TRACKED_ACTIONS,
    plans.finance_report_export: plans_sql.FINANCE_REPORT_TOTALS,
}

# Reports whose joins, ranks or quantiles use a different code path on large tables.
SCALE_DEPENDENT = [
    inventory.replenishment_queue,
    inventory.cycle_count_queue,
    inventory.historical_stockout_rate,
    inventory.adjustments_by_shift,
    inventory.exposure_pareto,
    inventory.adjustment_approval_review,
    finance.cost_to_serve,
    quality.dq_source_rules,
    explore.slicer_options,
    explore.box_statistics,
]

# Reports that return rows even for empty input, or that inspect their input before building the query plan.
EMPTINESS_DEPENDENT = [
    inventory.kpi_summary,
    inventory.tier_distribution,
    inventory.value_risk_segments,
    finance.cost_to_serve,
    quality.dq_report,
    explore.column_profile,
    explore.numeric_column_inference,
    explore.age_histogram,
    uploads.join_key_evidence,
]

# Plan nodes that indicate a Cartesian product, a nested loop join or a row-at-a-time Python UDF.
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class Case(NamedTuple):
    """A report query and the names of the fixtures that provide its data directory and Spark session."""

    query: Callable
    folder: str
    session: str = "spark"


CASES = [
    *(
        Case(query, dir_fixture)
        for query in STATEMENTS
        for dir_fixture in ("small_dir", "messy_dir")
    ),
    *(Case(query, "messy_dir", "wide_spark") for query in SCALE_DEPENDENT),
    *(Case(query, "empty_dir") for query in EMPTINESS_DEPENDENT),
]


def assert_scalable(df):
    plan = plan_of(df)
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan]


def compare(query, data_dir, spark):
    result_df = query(derived_session(spark, {}), data_dir)
    assert_matches_sql(result_df, STATEMENTS[query], data_dir)
    assert_scalable(result_df)


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every intermediate Parquet write, since a result's plan only covers steps after the last."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(request, checked_writes):
    """Run the selected cases concurrently in separate sessions, since a single case leaves most cores idle."""
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, case.query, *map(request.getfixturevalue, case[1:]))
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: "-".join([case.query.__name__, *case[1:]])
)
def test_report_matches_reference_sql(comparisons, case):
    comparisons[case].result()

"""DuckDB reference queries for the publishing jobs' summaries. Tests compare job output against them."""

from string import ascii_lowercase, ascii_uppercase

from tallyworks.finance import duckdb_sql as finance
from tallyworks.inventory import duckdb_sql as inventory
from tallyworks.quality.duckdb_sql import QUALITY_REPORT
from tallyworks.sources.schemas import INVENTORY_FACT_DATES, SCHEMAS


def _control_totals_sql(*reports: tuple[str, str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report, count(*) AS row_count,"
        f" coalesce(sum({control_col}::DECIMAL(30,2)), 0)::DOUBLE AS control_total FROM ({query})"
        for name, control_col, query in reports
    )


INVENTORY_REPORT_TOTALS = _control_totals_sql(
    ("kpi_summary", "metric_value", inventory.KPI_SUMMARY),
    (
        "sku_replenishment_priorities",
        "adjustment_exposure",
        inventory.REPLENISHMENT_QUEUE,
    ),
    (
        "sku_location_count_priorities",
        "location_adjustment_exposure",
        inventory.CYCLE_COUNT_QUEUE,
    ),
    (
        "location_variance_summary",
        "total_adjustment_value",
        inventory.LOCATION_VARIANCE_SUMMARY,
    ),
    ("stockout_risk_report", "total_physical_qty", inventory.STOCKOUT_REPORT),
    ("data_quality_checks", "records_affected", QUALITY_REPORT),
)

FINANCE_REPORT_TOTALS = _control_totals_sql(
    ("monthly_financial_summary", "revenue", finance.MANAGEMENT_SUMMARY),
    ("product_performance", "gross_profit", finance.PRODUCT_PERFORMANCE),
    ("cash_flow_summary", "operating_cash_flow", finance.MONTHLY_CASH_FLOW),
    ("receivables_aging", "remaining_balance", finance.RECEIVABLES_AGING),
)

STRICT_RUN_SUMMARY = f"""
WITH skus AS ({inventory.REPLENISHMENT_TIER_STRICT}), bins AS ({inventory.CONTROL_TIER_P75})
SELECT 'replenishment_tier' AS section, replenishment_tier AS item, count(*) AS records, NULL::VARCHAR AS status
FROM skus GROUP BY 2
UNION ALL
SELECT 'control_tier', control_tier, count(*), NULL FROM bins GROUP BY 2
UNION ALL
SELECT 'check', 'sku_replenishment_queue_grain', count(*),
       IF(count(*) = (SELECT count(DISTINCT sku) FROM product_master), 'PASS', 'FAIL')
FROM skus
UNION ALL
SELECT 'check', 'sku_location_count_queue_grain', count(*),
       IF(count(*) = (SELECT count(DISTINCT (sku, location)) FROM inventory_snapshot
                      WHERE sku IS NOT NULL AND location IS NOT NULL), 'PASS', 'FAIL')
FROM bins
UNION ALL
SELECT 'check', 'stockout_report_tier_filter', count(*), IF(count(*) > 0, 'PASS', 'FAIL')
FROM skus WHERE replenishment_tier IN ('Critical', 'High')
"""

PACKAGE_VERDICT = f"""
SELECT count(*) AS checks_total, count(*) FILTER (status = 'PASS') AS checks_passed,
       coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (status <> 'PASS'), '') AS failed_checks,
       bool_and(status = 'PASS') AS published
FROM ({QUALITY_REPORT})
"""


def _normalize_code_sql(col: str) -> str:
    return f"translate(trim({col}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


def _repair_outcomes_sql(
    table: str,
    code_cols: str,
    required: str,
    is_invalid: str,
    keys: str,
    control_col: str,
) -> str:
    normalized_cols = ", ".join(
        f"{_normalize_code_sql(col)} AS {col}" for col in code_cols.split()
    )
    return f"""(
    WITH judged AS (
        SELECT *, CASE WHEN sku = '' OR {" OR ".join(f"{name} IS NULL" for name in required.split())} THEN 'incomplete'
                       WHEN sku NOT IN (SELECT {_normalize_code_sql("sku")} FROM product_master) THEN 'unknown_sku'
                       WHEN {is_invalid} THEN 'impossible' END AS fault
        FROM (SELECT * REPLACE ({normalized_cols}) FROM {table})),
    placed AS (
        SELECT *, rank() OVER versions AS standing, row_number() OVER versions AS place FROM judged
        WINDOW versions AS (
            PARTITION BY fault, {keys} ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in SCHEMAS[table].names)}))
    SELECT '{table}' AS source,
           coalesce(fault, CASE WHEN place = 1 THEN 'kept' WHEN standing = 1 THEN 'duplicate' ELSE 'superseded' END)
               AS outcome,
           count(*) AS records, coalesce(sum({control_col}), 0)::BIGINT AS control_total
    FROM placed GROUP BY ALL)"""


REPAIR_OUTCOMES = " UNION ALL ".join(
    [
        _repair_outcomes_sql(
            "product_master", "sku active_flag", "sku", "false", "sku", "reorder_point"
        ),
        _repair_outcomes_sql(
            "inventory_snapshot",
            "sku",
            "snapshot_date sku location system_qty physical_qty unit_cost",
            "least(system_qty, physical_qty) < 0",
            "snapshot_date, sku, location",
            "physical_qty",
        ),
        _repair_outcomes_sql(
            "stock_transactions",
            "sku transaction_type",
            "transaction_date sku location quantity",
            "false",
            "transaction_id",
            "quantity",
        ),
        _repair_outcomes_sql(
            "demand_orders",
            "sku",
            "order_date sku ordered_qty shipped_qty promised_date",
            "shipped_qty > ordered_qty OR ship_date < order_date",
            "order_id",
            "ordered_qty",
        ),
        _repair_outcomes_sql(
            "cycle_counts",
            "sku scheduled_flag completed_flag recount_flag",
            "count_date sku location variance_qty",
            "false",
            "count_id",
            "variance_qty",
        ),
    ]
)


def _raised_actions_sql(days_back: int) -> str:
    day = f"(SELECT max(snapshot_date) - {days_back} FROM main.inventory_snapshot)"
    ctes = (
        f"{name} AS (FROM main.{name} WHERE {date_col} <= {day})"
        for name, date_col in INVENTORY_FACT_DATES.items()
    )
    return f"""(
    WITH {", ".join(ctes)}
    SELECT {days_back} AS back, {day} AS day, * FROM (
        SELECT 'replenish' AS action, sku, '' AS location, priority_rank,
               round(unit_cost * greatest(reorder_point - total_physical_qty, 0), 2) AS impact
        FROM ({inventory.REPLENISHMENT_QUEUE}) WHERE action_flag = 'Y'
        UNION ALL
        SELECT 'count', sku, location, priority_rank, location_adjustment_exposure
        FROM ({inventory.CYCLE_COUNT_QUEUE}) WHERE count_action_flag = 'Y'
        UNION ALL
        SELECT 'investigate', '', location, priority_rank, total_adjustment_value
        FROM ({inventory.LOCATION_VARIANCE_SUMMARY})
        WHERE recurring_variance_pairs > 0 AND total_adjustment_value > 0))"""


TRACKED_ACTIONS = f"""
SELECT action, sku, location, min(day) AS opened_on, max(day) AS last_raised_on,
       arg_max(priority_rank, day) AS priority_rank, arg_max(impact, day) AS expected_impact,
       CASE WHEN min(back) > 0 THEN 'closed' WHEN count(*) = 1 THEN 'new' WHEN bool_or(back = 28) THEN 'open'
            ELSE 'reopened' END AS status,
       CASE action WHEN 'replenish' THEN 'Purchasing lead' WHEN 'count' THEN 'Inventory control lead'
            ELSE 'Warehouse manager' END AS owner,
       IF(status = 'reopened', max(day), min(day))
           + CASE action WHEN 'replenish' THEN 7 WHEN 'count' THEN 14 ELSE 30 END AS target_date
FROM ({" UNION ALL ".join(map(_raised_actions_sql, (56, 28, 0)))})
GROUP BY action, sku, location
"""

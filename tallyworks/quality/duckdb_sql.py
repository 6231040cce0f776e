"""DuckDB SQL reference implementations of the data quality reports, used by the tests to verify the Spark jobs."""

from tallyworks.functions.duckdb_sql import text
from tallyworks.inventory.duckdb_sql import CYCLE_COUNT_QUEUE, REPLENISHMENT_QUEUE
from tallyworks.quality import outputs, sources
from tallyworks.quality.checks import Check
from tallyworks.sources.schemas import (
    INVENTORY_FACT_DATES,
    INVENTORY_KEYS,
    INVENTORY_SCHEMAS,
)


def _check_results_sql(affected_sql: str, checks: list[Check]) -> str:
    """Build SQL that unpivots a single-row query with one column per check into check results.

    Only the ``details`` text comes from the Spark checks.
    """
    details_sql = ", ".join(
        f"({text(check.name)}, {text(check.details)})" for check in checks
    )
    return f"""
    SELECT name AS check_name, IF(value = 0, 'PASS', 'FAIL') AS status, value AS records_affected, details
    FROM (UNPIVOT (SELECT COLUMNS(*)::BIGINT FROM ({affected_sql})) ON COLUMNS(*))
    LEFT JOIN (VALUES {details_sql}) AS wording(name, details) USING (name)"""


def _completeness_check_sql(table: str) -> str:
    blank_count = " + ".join(
        rf"count(*) FILTER (regexp_full_match(coalesce({name}::VARCHAR, ''), '[\t-\r\x{{85}}\p{{Z}}]*'))"
        for name in INVENTORY_SCHEMAS[table].names
    )
    key_count = f"SELECT count(*) FROM (SELECT DISTINCT {', '.join(INVENTORY_KEYS[table])} FROM {table})"
    return f'(SELECT {blank_count} + count(*) - ({key_count}) FROM {table}) AS "{table}.csv required fields and duplicates"'


_SKU_REFERENCES = " UNION ALL ".join(
    f"SELECT '{table}' AS source, sku, {date_col} AS day FROM {table}"
    for table, date_col in INVENTORY_FACT_DATES.items()
)

_ORPHAN_ROWS = f"SELECT * FROM ({_SKU_REFERENCES}) WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM product_master)"

REQUIRED_AND_UNIQUE_CHECKS = _check_results_sql(
    f"SELECT {', '.join(map(_completeness_check_sql, INVENTORY_KEYS))}",
    [sources.completeness_check(table, key) for table, key in INVENTORY_KEYS.items()],
)

SOURCE_RULE_CHECKS = _check_results_sql(
    f"""
    SELECT (SELECT count(*) FROM ({_ORPHAN_ROWS})) AS sku_reference_integrity,
           (SELECT count(*) FROM inventory_snapshot WHERE least(system_qty, physical_qty) < 0)
               AS non_negative_inventory,
           (SELECT count(*) FROM inventory_snapshot AS snapshot
            WHERE unit_cost <> (SELECT max(unit_cost) FROM product_master WHERE sku = snapshot.sku))
               AS snapshot_cost_matches_master,
           (SELECT count(*) FROM demand_orders WHERE shipped_qty > ordered_qty) AS shipped_not_over_ordered,
           (SELECT count(*) FROM demand_orders WHERE ship_date < order_date) AS ship_date_not_before_order,
           (SELECT max(snapshot_date) - min(snapshot_date) IS DISTINCT FROM 179 FROM inventory_snapshot)
               AS date_range_180_days,
           (SELECT count(DISTINCT transaction_type) < 6 FROM stock_transactions
            WHERE transaction_type IN ('RECEIPT', 'PICK', 'ADJUSTMENT', 'TRANSFER_IN', 'TRANSFER_OUT', 'RETURN'))
               AS required_transaction_types,
           NOT EXISTS (FROM demand_orders WHERE shipped_qty < ordered_qty) AS partial_shipments,
           NOT EXISTS (FROM demand_orders WHERE ship_date > promised_date) AS delayed_shipments,
           (SELECT count(*) < 3000 FROM demand_orders) AS minimum_order_volume,
           (SELECT count(*) < 8000 FROM stock_transactions) AS minimum_transaction_volume,
           (SELECT count(*) < 450 FROM cycle_counts) AS minimum_cycle_count_volume""",
    sources.build_rules(sources.Expectations()),
)

OUTPUT_CHECKS = _check_results_sql(
    f"""
    WITH skus AS ({REPLENISHMENT_QUEUE}), bins AS ({CYCLE_COUNT_QUEUE})
    SELECT 0 AS replenishment_tier_reconciliation, 0 AS count_tier_reconciliation,
           (SELECT count(*) FROM skus) <> (SELECT count(DISTINCT sku) FROM product_master)
               AS replenishment_output_sku_grain,
           (SELECT count(*) FROM bins) <> (SELECT count(DISTINCT (sku, location)) FROM inventory_snapshot
                                           WHERE sku IS NOT NULL AND location IS NOT NULL)
               AS count_output_all_sku_locations,
           (SELECT count(*) FILTER (replenishment_tier = 'Routine') <= count(*) / 2 FROM skus)
               AS replenishment_routine_majority,
           (SELECT count(*) FILTER (control_tier = 'Routine') <= count(*) / 2 FROM bins) AS count_routine_majority,
           0 AS count_queue_has_no_enterprise_stockout, 0 AS stockout_report_sku_grain,
           0 AS stockout_report_tier_filter""",
    outputs.CHECKS,
)

QUALITY_REPORT = f"{REQUIRED_AND_UNIQUE_CHECKS} UNION ALL {SOURCE_RULE_CHECKS} UNION ALL {OUTPUT_CHECKS}"

_NORMALIZED_SKU = "translate(trim({}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

ORPHAN_SKUS = f"""
SELECT *, (SELECT min(sku) FROM product_master
           WHERE {_NORMALIZED_SKU.format("sku")} = {_NORMALIZED_SKU.format("orphans.sku")}) AS likely_sku
FROM (SELECT source, sku, count(*) AS orphan_rows, min(day) AS first_date, max(day) AS last_date
      FROM ({_ORPHAN_ROWS}) GROUP BY ALL) AS orphans
"""

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, {key[0]}::VARCHAR AS key_value,
           {"sku, location" if len(key) > 1 else "NULL::VARCHAR AS sku, NULL::VARCHAR AS location"},
           count(*) AS row_count, count(DISTINCT whole) AS version_count, count(DISTINCT whole) > 1 AS conflicting
    FROM {table} AS whole GROUP BY {", ".join(f"whole.{name}" for name in key)} HAVING count(*) > 1"""
    for table, key in INVENTORY_KEYS.items()
)

SNAPSHOT_GAPS = """
WITH days AS (
    SELECT DISTINCT sku, location, snapshot_date FROM inventory_snapshot
    WHERE sku IS NOT NULL AND location IS NOT NULL),
steps AS (
    SELECT sku, location, snapshot_date AS previous_date,
           lead(snapshot_date) OVER (PARTITION BY sku, location ORDER BY snapshot_date) AS next_date,
           (next_date - previous_date)::INTEGER AS step_days
    FROM days),
usual AS (
    SELECT sku, location, step_days AS usual_step_days FROM steps WHERE step_days IS NOT NULL
    GROUP BY sku, location, step_days
    QUALIFY row_number() OVER (PARTITION BY sku, location ORDER BY count(*) DESC, step_days) = 1)
SELECT * FROM steps JOIN usual USING (sku, location) WHERE step_days > usual_step_days
"""

BOOK_STOCK_RECONCILIATION = """
WITH books AS (
    SELECT sku, location, snapshot_date, max(system_qty)::BIGINT AS book FROM inventory_snapshot
    WHERE sku IS NOT NULL AND location IS NOT NULL AND system_qty IS NOT NULL GROUP BY ALL),
intervals AS (
    SELECT sku, location, lag(snapshot_date) OVER by_date AS from_date, snapshot_date AS to_date,
           book - lag(book) OVER by_date AS book_change
    FROM books WINDOW by_date AS (PARTITION BY sku, location ORDER BY snapshot_date)),
explained AS (
    SELECT intervals.*,
           (coalesce(sum(quantity) FILTER (transaction_type IN ('RECEIPT', 'RETURN', 'TRANSFER_IN')), 0)
               - coalesce(sum(quantity) FILTER (transaction_type IN ('PICK', 'TRANSFER_OUT')), 0))::BIGINT
               AS net_movement_qty,
           coalesce(sum(abs(quantity::BIGINT)) FILTER (transaction_type = 'ADJUSTMENT'), 0)::BIGINT AS adjustment_qty
    FROM intervals LEFT JOIN stock_transactions AS moves
      ON moves.sku = intervals.sku AND moves.location = intervals.location
     AND transaction_date > from_date AND transaction_date <= to_date
    GROUP BY ALL)
SELECT *, book_change - net_movement_qty AS difference_qty FROM explained WHERE abs(difference_qty) > adjustment_qty
"""

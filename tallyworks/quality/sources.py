"""Data quality checks on the raw inventory sources, including rows that are excluded from the queues."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyworks.functions.names import quoted
from tallyworks.functions.text import is_blank_sql
from tallyworks.operators.joins import lookup_join, combine_summaries, union_by_name
from tallyworks.quality.checks import Check, run_checks, table_satisfies
from tallyworks.sources.schemas import INVENTORY_KEYS, MOVEMENT_TYPES
from tallyworks.sources.store import Tables


@dataclass(frozen=True)
class Expectations:
    """Expected date coverage and minimum row counts for a complete source delivery."""

    period_days: int = 180
    min_orders: int = 3000
    min_movements: int = 8000
    min_counts: int = 450


def completeness_check(table: str, key: tuple[str, ...]) -> Check:
    """Build a check that sums the blank values and extra rows per key counted by ``_flaws_per_key``."""
    details = (
        f"Every column must be filled, and ({', '.join(key)}) must identify a row."
    )
    return Check(
        f"{table}.csv required fields and duplicates",
        "sum(_blanks + _surplus)",
        details,
    )


def _flaws_per_key(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Count blank values and duplicate rows per key.

    Keys that differ only by date are grouped into 64-day buckets, using a bitmap to count distinct days.
    """
    blanks_sql = " + ".join(
        f"CAST({is_blank_sql(field)} AS INT)" for field in rows.schema
    )
    group_cols, n_keys = list(key), "1"
    if date_cols := [
        name for name, dtype in rows.dtypes if name in key and dtype == "date"
    ]:
        epoch_day = f"unix_date({quoted(date_cols[0])})"
        group_cols[key.index(date_cols[0])] = expr(f"{epoch_day} & -64")
        n_keys = f"bit_count(bit_or(1L << coalesce({epoch_day} & 63, 0)))"
    return rows.groupBy(*group_cols).agg(
        expr(f"sum({blanks_sql}) AS _blanks"), expr(f"count(*) - {n_keys} AS _surplus")
    )


def completeness_checks(
    tables: Tables, keys: Mapping[str, tuple[str, ...]] = INVENTORY_KEYS
) -> DataFrame:
    """Run one check for blank values and duplicate keys on each table in ``keys``."""
    return union_by_name(
        run_checks(_flaws_per_key(tables[name], key), [completeness_check(name, key)])
        for name, key in keys.items()
    )


def _compute_sku_metrics(tables: Tables) -> DataFrame:
    """Return one row with the count of fact rows with unknown SKUs and all snapshot metrics, computed in one pass."""
    costs = (
        tables["product_master"]
        .groupBy("sku")
        .agg(expr("max(unit_cost) AS master_cost"))
    )
    master = costs.withColumn("known", lit(True))
    is_negative = "system_qty < 0 OR physical_qty < 0 AS is_negative"
    sku_references = union_by_name(
        [
            tables["inventory_snapshot"].selectExpr(
                "sku", "unit_cost", "snapshot_date", is_negative
            ),
            *(
                tables[name].select("sku")
                for name in ("stock_transactions", "demand_orders", "cycle_counts")
            ),
        ]
    )
    sku_stats = sku_references.groupBy("sku", "unit_cost").agg(
        expr("count(*) AS uses"),
        expr("count_if(is_negative) AS negative"),
        expr("min(snapshot_date) AS first_day"),
        expr("max(snapshot_date) AS last_day"),
    )
    return lookup_join(sku_stats, master, "sku", "left", store_rows=True).selectExpr(
        "sum(IF(known, 0, uses)) AS orphans",
        "sum(IF(unit_cost <> master_cost, uses, 0)) AS miscosted",
        "sum(negative) AS negative",
        "datediff(max(last_day), min(first_day)) + 1 AS days",
    )


def build_rules(expected: Expectations) -> list[Check]:
    """Build the source validation rules over the metrics computed by ``rule_checks``."""
    return [
        Check(
            "sku_reference_integrity",
            "orphans",
            "Every sku in the facts must be in the product master.",
        ),
        table_satisfies(
            f"date_range_{expected.period_days}_days",
            f"days = {expected.period_days}",
            f"The snapshots must span {expected.period_days} days.",
        ),
        Check(
            "non_negative_inventory",
            "negative",
            "Neither book nor shelf stock may be below zero.",
        ),
        Check(
            "snapshot_cost_matches_master",
            "miscosted",
            "Snapshots must carry the product master's cost.",
        ),
        Check(
            "shipped_not_over_ordered",
            "excess",
            "No more may be shipped than was ordered.",
        ),
        Check(
            "ship_date_not_before_order",
            "premature",
            "Nothing may ship before it was ordered.",
        ),
        table_satisfies(
            "required_transaction_types",
            "has_all_types",
            "Every type of movement must occur.",
        ),
        table_satisfies(
            "partial_shipments",
            "partial > 0",
            "An export without any partial shipment was filtered.",
        ),
        table_satisfies(
            "delayed_shipments",
            "delayed > 0",
            "An export without any late shipment was filtered.",
        ),
        *(
            table_satisfies(
                f"minimum_{entity}_volume",
                f"{metric} >= {minimum}",
                f"At least {minimum} {metric} are expected.",
            )
            for entity, metric, minimum in (
                ("order", "orders", expected.min_orders),
                ("transaction", "movements", expected.min_movements),
                ("cycle_count", "counts", expected.min_counts),
            )
        ),
    ]


def rule_checks(tables: Tables, expected: Expectations = Expectations()) -> DataFrame:
    """Run the checks for unknown SKUs, invalid values, cost mismatches, coverage and volume."""
    metrics = combine_summaries(
        _compute_sku_metrics(tables),
        tables["demand_orders"].selectExpr(
            "count(*) AS orders",
            "count_if(shipped_qty > ordered_qty) AS excess",
            "count_if(shipped_qty < ordered_qty) AS partial",
            "count_if(ship_date < order_date) AS premature",
            "count_if(ship_date > promised_date) AS delayed",
        ),
        tables["stock_transactions"].selectExpr(
            "count(*) AS movements",
            " AND ".join(
                f"bool_or(transaction_type = '{kind}')" for kind in MOVEMENT_TYPES
            )
            + " AS has_all_types",
        ),
        tables["cycle_counts"].selectExpr("count(*) AS counts"),
    )
    return run_checks(metrics, build_rules(expected))

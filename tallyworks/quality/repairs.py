"""Detailed data quality reports that identify the inventory source records to repair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, trim

from tallyworks.functions.text import ascii_upper
from tallyworks.inventory.positions import PAIR_KEYS, distinct_skus
from tallyworks.operators.day_sets import collect_day_sets
from tallyworks.operators.joins import union_by_name
from tallyworks.sources.schemas import INVENTORY_FACT_DATES, INVENTORY_KEYS
from tallyworks.sources.store import Tables


def _normalized_sku() -> Column:
    return ascii_upper(trim("sku")).alias("spelling")


def find_orphan_skus(tables: Tables) -> DataFrame:
    """Find SKUs in each fact table that are missing from the product master, and suggest a likely match."""
    sku_references = union_by_name(
        tables[name].selectExpr(f"'{name}' AS source", "sku", f"{date_col} AS day")
        for name, date_col in INVENTORY_FACT_DATES.items()
    )
    orphans = (
        sku_references.groupBy("source", "sku")
        .agg(
            expr("count(*) AS orphan_rows"),
            expr("min(day) AS first_date"),
            expr("max(day) AS last_date"),
        )
        .join(
            distinct_skus(tables["product_master"]).withColumn("known", lit(True)),
            "sku",
            "left",
        )
        .filter("known IS NULL")
        .select("*", _normalized_sku())
    )
    sku_lookup = (
        tables["product_master"]
        .groupBy(_normalized_sku())
        .agg(expr("min(sku) AS likely_sku"))
    )
    return orphans.join(sku_lookup, "spelling", "left").selectExpr(
        "source", "sku", "orphan_rows", "first_date", "last_date", "likely_sku"
    )


def find_duplicate_keys(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Find duplicate keys. Identical rows are harmless resends; differing rows are flagged as conflicting."""
    versions = rows.groupBy(rows.columns).agg(expr("count(*) AS copies"))
    return (
        versions.groupBy(*key)
        .agg(expr("sum(copies) AS row_count"), expr("count(*) AS version_count"))
        .filter("row_count > 1")
        .withColumn("conflicting", expr("version_count > 1"))
    )


def find_all_duplicate_keys(tables: Tables) -> DataFrame:
    """Run ``find_duplicate_keys`` on all five sources, renaming only the first key column to ``key_value``."""
    duplicates = union_by_name(
        find_duplicate_keys(tables[name], key).selectExpr(
            f"'{name}' AS source",
            f"CAST({key[0]} AS STRING) AS key_value",
            f"* EXCEPT ({key[0]})",
        )
        for name, key in INVENTORY_KEYS.items()
    )
    return duplicates.selectExpr(
        "source", "key_value", *PAIR_KEYS, "row_count", "version_count", "conflicting"
    )


def find_snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Find intervals between a bin's consecutive snapshot dates that exceed its most frequent interval."""
    valid_snapshots = snapshots.filter("sku IS NOT NULL AND location IS NOT NULL")
    steps_sql = (
        "transform(slice(days, 2, size(days)), (day, position) -> day - days[position])"
    )
    rarity_sql = "size(array_remove(steps, step))"
    mode_sql = f"array_min(transform(array_distinct(steps), step -> struct({rarity_sql} AS rarity, step AS step))).step"
    return (
        collect_day_sets(valid_snapshots, PAIR_KEYS, "snapshot_date", days="true")
        .withColumn("steps", expr(steps_sql))
        .withColumn("usual_step_days", expr(mode_sql))
        .selectExpr(
            *PAIR_KEYS,
            "days",
            "usual_step_days",
            "posexplode_outer(steps) AS (position, step_days)",
        )
        .filter("step_days > usual_step_days")
        .selectExpr(
            *PAIR_KEYS,
            "date_from_unix_date(days[position]) AS previous_date",
            "date_from_unix_date(days[position + 1]) AS next_date",
            "step_days",
            "usual_step_days",
        )
    )


def unexplained_book_changes(snapshots: DataFrame, movements: DataFrame) -> DataFrame:
    """Find snapshot intervals where a bin's change in book stock doesn't reconcile with its movements.

    Adjustments are unsigned, so their total acts as a tolerance in either direction. Snapshots and movements are
    unioned into one daily timeline, so interval totals can be derived from running totals without a range join.
    """
    net_sql = """
        CASE WHEN transaction_type IN ('RECEIPT', 'RETURN', 'TRANSFER_IN') THEN CAST(quantity AS BIGINT)
             WHEN transaction_type IN ('PICK', 'TRANSFER_OUT') THEN -CAST(quantity AS BIGINT)
        END AS net"""
    adjusted_sql = "IF(transaction_type = 'ADJUSTMENT', abs(CAST(quantity AS BIGINT)), NULL) AS adjusted"
    daily_totals = (
        union_by_name(
            [
                snapshots.filter("system_qty IS NOT NULL").selectExpr(
                    *PAIR_KEYS, "snapshot_date AS day", "system_qty"
                ),
                movements.selectExpr(
                    *PAIR_KEYS, "transaction_date AS day", net_sql, adjusted_sql
                ),
            ]
        )
        .filter("sku IS NOT NULL AND location IS NOT NULL AND day IS NOT NULL")
        .groupBy(*PAIR_KEYS, "day")
        .agg(
            expr("CAST(max(system_qty) AS BIGINT) AS book"),
            expr("coalesce(sum(net), 0) AS net"),
            expr("coalesce(sum(adjusted), 0) AS adjusted"),
        )
    )
    bin_window = Window.partitionBy(*PAIR_KEYS).orderBy("day")
    running_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def diff_from_previous(name: str) -> Column:
        return col(name) - lag(name).over(bin_window)

    return (
        daily_totals.withColumns(
            {
                "net": F.sum("net").over(running_window),
                "adjusted": F.sum("adjusted").over(running_window),
            }
        )
        .filter("book IS NOT NULL")
        .select(
            *PAIR_KEYS,
            lag("day").over(bin_window).alias("from_date"),
            col("day").alias("to_date"),
            diff_from_previous("book").alias("book_change"),
            diff_from_previous("net").alias("net_movement_qty"),
            diff_from_previous("adjusted").alias("adjustment_qty"),
        )
        .withColumn("difference_qty", expr("book_change - net_movement_qty"))
        .filter("abs(difference_qty) > adjustment_qty")
    )

"""Inventory levels over time for each SKU and location.

Rows are aggregated to one per SKU, location and day before any window function runs, so window partition size is
bounded by the number of days, even for heavily skewed keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lag

from tallyworks.functions.packing import unpack_first_sql, pack, unpack_second_sql
from tallyworks.inventory.positions import PAIR_KEYS
from tallyworks.operators.day_sets import collect_day_sets


def roll_forward(snapshots: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute each bin's balance from its first snapshot and later picks and receipts, one row per day with movements.

    Picks are capped at the available stock and unmet demand is lost. Receipts become available the next day. No
    iteration is needed: cumulative lost demand equals the largest deficit of the unconstrained running balance so far.
    """
    initial_stock = (
        snapshots.filter(
            "sku IS NOT NULL AND location IS NOT NULL AND physical_qty IS NOT NULL"
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            expr(f"max({pack('-unix_date(snapshot_date)', 'physical_qty')}) AS oldest")
        )
        .selectExpr(
            *PAIR_KEYS,
            f"date_from_unix_date(-{unpack_first_sql('oldest')}) AS start_date",
            f"greatest({unpack_second_sql('oldest')}, 0) AS start_qty",
        )
    )
    daily_movements = (
        movements.filter("quantity > 0 AND transaction_type IN ('PICK', 'RECEIPT')")
        .groupBy(*PAIR_KEYS, col("transaction_date").alias("movement_date"))
        .agg(
            expr("sum(IF(transaction_type = 'PICK', quantity, 0)) AS demand_qty"),
            expr("sum(IF(transaction_type = 'RECEIPT', quantity, 0)) AS received_qty"),
        )
    )
    date_window = Window.partitionBy(*PAIR_KEYS).orderBy("movement_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily_movements.join(initial_stock, PAIR_KEYS)
        .filter("movement_date > start_date")
        .withColumn(
            "net_so_far", expr("sum(received_qty - demand_qty)").over(running_window)
        )
        .withColumn(
            "deepest",
            expr("min(start_qty + net_so_far - received_qty)").over(running_window),
        )
        .withColumn("closing_qty", expr("start_qty + net_so_far - least(deepest, 0)"))
        .withColumn(
            "opening_qty", coalesce(lag("closing_qty").over(date_window), "start_qty")
        )
        .selectExpr(
            *PAIR_KEYS,
            "movement_date",
            "opening_qty",
            "demand_qty",
            "received_qty",
            "least(opening_qty, demand_qty) AS picked_qty",
            "closing_qty",
        )
    )


def stockout_episodes(snapshots: DataFrame) -> DataFrame:
    """Return one row per bin and stockout episode. A day is a stockout if none of its snapshots shows stock.

    Only bins with at least one out-of-stock snapshot are exploded into daily rows. Stockout days are grouped into
    episodes by their recovery date.
    """
    valid_snapshots = snapshots.filter("sku IS NOT NULL AND location IS NOT NULL")
    daily_status = (
        collect_day_sets(
            valid_snapshots,
            PAIR_KEYS,
            "snapshot_date",
            bare="physical_qty <= 0",
            stocked="physical_qty > 0",
        )
        .filter("size(bare) > 0")
        .selectExpr(
            *PAIR_KEYS,
            "size(stocked) AS stocked_days",
            "concat(stocked, array_except(bare, stocked)) AS days",
        )
        .selectExpr(
            *PAIR_KEYS, "stocked_days", "posexplode_outer(days) AS (position, day)"
        )
        .selectExpr(
            *PAIR_KEYS,
            "date_from_unix_date(day) AS snapshot_date",
            "position >= stocked_days AS is_empty",
        )
    )
    reverse_window = (
        Window.partitionBy(*PAIR_KEYS)
        .orderBy(desc("snapshot_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_status.withColumn(
            "recovered_date",
            expr("min(IF(is_empty, NULL, snapshot_date))").over(reverse_window),
        )
        .filter("is_empty")
        .groupBy(*PAIR_KEYS, "recovered_date")
        .agg(
            expr("min(snapshot_date) AS start_date"),
            expr("max(snapshot_date) AS last_empty_date"),
            expr("count(*) AS empty_snapshots"),
        )
        .selectExpr(
            *PAIR_KEYS,
            "start_date",
            "last_empty_date",
            "empty_snapshots",
            "recovered_date",
            "datediff(recovered_date, start_date) AS days_to_recover",
        )
    )

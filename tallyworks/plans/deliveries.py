"""Incremental, idempotent table updates from deliveries that may arrive out of order or more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyworks.finance.cash_flow import sum_ledgers, cash_flow, monthly_ledger
from tallyworks.inventory.positions import incomplete_snapshot_reason
from tallyworks.plans.feed_loads import QUARANTINE_TABLE
from tallyworks.session import to_session, sized_session
from tallyworks.sources.schemas import INVENTORY_KEYS
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import PARTITION, Batch, TableStore

SNAPSHOTS_TABLE = "inventory_snapshot"
LEDGER_TABLE = "monthly_ledger"
CASH_FLOW_TABLE = "monthly_cash_flow"

# Rows have no version, so deduplication keeps the greatest row per key by these columns, regardless of arrival order.
_TIE_BREAK_COLUMNS = ("physical_qty", "system_qty", "unit_cost", "zone")


def merge_snapshots(store: TableStore, delivery_id: str, delivery: DataFrame) -> None:
    """Merge a delivery into the stored snapshots, deduplicating by date, SKU and location.

    The table is partitioned by day, with as few files as each day needs, and only the affected partitions are read and
    rewritten. Incomplete rows are quarantined. Merge parallelism scales with the size of those partitions; open a
    large delivery in its ``session_for`` session so that it is also read in small tasks.
    """
    batch = Batch(f"{SNAPSHOTS_TABLE}/{delivery_id}")
    if store.has_applied(batch):
        return
    partition_col = col("snapshot_date").cast("string").alias(PARTITION)
    validated = delivery.withColumn("reason", incomplete_snapshot_reason())
    candidates = validated.filter("reason IS NULL").drop("reason")
    partition_counts = dict(candidates.groupBy(partition_col).count().collect())
    row_count = sum(partition_counts.values())
    if SNAPSHOTS_TABLE in store:
        existing = store.partitions(
            SNAPSHOTS_TABLE, partition_counts, sized_session(store.spark)
        )
        candidates = candidates.unionByName(existing)
        row_count = row_count + existing.count()
    candidates = to_session(sized_session(store.spark, row_count), candidates)
    keys = INVENTORY_KEYS[SNAPSHOTS_TABLE]
    deduped = (
        candidates.groupBy(*keys)
        .agg(F.max(struct(*_TIE_BREAK_COLUMNS)).alias("winner"))
        .select(*keys, "winner.*")
    )
    store.write(
        patch={
            SNAPSHOTS_TABLE: deduped.select(*delivery.columns, partition_col).hint(
                "rebalance", PARTITION
            )
        },
        append={QUARANTINE_TABLE: validated.filter("reason IS NOT NULL")},
        batch=batch,
    )


def refresh_cash_flow(
    store: TableStore,
    delivery_id: str,
    sales: DataFrame,
    receipts: DataFrame,
    expenses: DataFrame,
) -> None:
    """Incrementally update the stored monthly cash flow from one delivery, without rereading earlier deliveries.

    A separate ledger table stores the totals for every month, including those not yet reported for lack of sales.
    """
    batch = Batch(f"{CASH_FLOW_TABLE}/{delivery_id}")
    if store.has_applied(batch):
        return
    ledger = monthly_ledger(sales, receipts, expenses)
    ledger = materialize(
        sum_ledgers(store[LEDGER_TABLE], ledger) if LEDGER_TABLE in store else ledger
    )
    store.write(
        replace={LEDGER_TABLE: ledger, CASH_FLOW_TABLE: cash_flow(ledger)}, batch=batch
    )

"""Streaming jobs for inventory snapshots and stock movements.

None of these jobs uses a watermark, because late data must always be counted. Their aggregates are independent of
arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.text import flags_to_yes_no, label
from tallyworks.inventory.policy import MIN_RECURRING_EVENTS
from tallyworks.inventory.positions import (
    PAIR_KEYS,
    deduplicate_products,
    filter_complete_snapshots,
)
from tallyworks.operators.joins import union_by_name
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Batch, TableStore
from tallyworks.streaming.runtime import KeyedTable, computed_once_per_batch, follow

DAILY_MOVEMENTS = "daily_movements"


def _sku_positions_table(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "sku_positions", ["sku"])


def _alerts_table(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "variance_alerts", PAIR_KEYS)


def follow_positions(
    snapshots: DataFrame, products: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains each SKU's stock position and reorder flag.

    State holds the latest snapshot per bin. Each micro-batch re-aggregates only the affected SKUs.
    The product master is read once, at stream startup.
    """
    store = TableStore(snapshots.sparkSession, output_dir)
    bin_table = KeyedTable(store, "bin_positions", PAIR_KEYS)
    sku_table = _sku_positions_table(store)
    reorder_points = materialize(
        deduplicate_products(products).select("sku", "reorder_point")
    )
    latest_snapshots = (
        filter_complete_snapshots(snapshots)
        .groupBy(*PAIR_KEYS)
        .agg(expr("max(struct(snapshot_date, physical_qty, system_qty)) AS latest"))
        .select(*PAIR_KEYS, "latest.*")
    )

    def write_batch(changed_bins: DataFrame, _: int) -> None:
        start_version = store.version
        bin_table.upsert(changed_bins)
        totals = (
            bin_table.read_changed(start_version)
            .groupBy("sku")
            .agg(
                expr("count(*) AS location_count"),
                expr("sum(system_qty) AS total_system_qty"),
                expr("sum(physical_qty) AS total_physical_qty"),
                expr("max(snapshot_date) AS latest_date"),
            )
        )
        positions = totals.join(reorder_points, "sku").selectExpr(
            *totals.columns,
            "total_physical_qty <= reorder_point AS reorder_point_trigger",
        )
        sku_table.upsert(flags_to_yes_no(positions))

    return follow(latest_snapshots, write_batch, output_dir, every)


def current_positions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of ``follow_positions``: one row per SKU."""
    return _sku_positions_table(TableStore(spark, output_dir)).read()


def follow_variance_alerts(
    snapshots: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts an alert for each bin whose variance recurs on another day.

    State is kept only for bins with a variance. It holds their distinct variance dates, at most one per calendar day.
    """
    alerts_table = _alerts_table(TableStore(snapshots.sparkSession, output_dir))
    recurring_variances = (
        snapshots.filter(
            "sku IS NOT NULL AND location IS NOT NULL AND system_qty <> physical_qty"
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            expr("sort_array(collect_set(snapshot_date)) AS days"),
            expr(
                "max(abs(CAST(system_qty AS BIGINT) - physical_qty)) AS max_absolute_variance"
            ),
        )
        .filter(f"size(days) >= {MIN_RECURRING_EVENTS}")
        .selectExpr(
            *PAIR_KEYS,
            "days[0] AS first_variance_date",
            f"days[{MIN_RECURRING_EVENTS - 1}] AS recurring_since",
            "element_at(days, -1) AS last_variance_date",
            "CAST(size(days) AS BIGINT) AS variance_days",
            "max_absolute_variance",
        )
    )
    return follow(
        recurring_variances,
        lambda batch_df, _: alerts_table.upsert(batch_df),
        output_dir,
        every,
    )


def variance_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of ``follow_variance_alerts``: one alert per bin."""
    return _alerts_table(TableStore(spark, output_dir)).read()


def follow_daily_movements(
    movements: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains deduplicated movement totals by day, zone and type.

    A row is new if it has appeared only in the current micro-batch. Using an aggregation instead of ``dropDuplicates``
    collapses heavily duplicated rows before the shuffle. State holds a hash of every distinct row, so run this with
    the RocksDB state store.
    """
    store = TableStore(movements.sparkSession, output_dir)
    row_hash = unhex(sha2(to_json(struct(*movements.columns)), 224))
    new_movements = (
        movements.filter("transaction_date IS NOT NULL")
        .withColumn("batch_time", current_timestamp())
        .groupBy("transaction_date", "zone", "transaction_type", "quantity", row_hash)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .select(
            "transaction_date",
            *(label(col(name)).alias(name) for name in ("zone", "transaction_type")),
            expr("1 AS movements"),
            expr("coalesce(quantity, 0) AS total_quantity"),
        )
    )

    def aggregate_movements(*dfs: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("movements", "total_quantity")]
        return (
            union_by_name(dfs)
            .groupBy("transaction_date", "zone", "transaction_type")
            .agg(*totals)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once_per_batch(aggregate_movements(batch_df)) as increments:
            # This action commits the stream's state, so it must run even for a replayed batch that the store skips.
            increments.count()
            totals = (
                aggregate_movements(store[DAILY_MOVEMENTS], increments)
                if DAILY_MOVEMENTS in store
                else increments
            )
            store.write(
                replace={DAILY_MOVEMENTS: totals},
                batch=Batch("movement_stream", batch_id),
            )

    return follow(new_movements, write_batch, output_dir, every)


def daily_movements(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of ``follow_daily_movements``: one row per day, zone and type."""
    return TableStore(spark, output_dir)[DAILY_MOVEMENTS]

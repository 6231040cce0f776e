"""Streaming jobs for customer orders, sales lines and cash receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyworks.finance.sales import LINE_REVENUE_SQL
from tallyworks.functions.numbers import money_sum
from tallyworks.inventory.positions import distinct_skus
from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Batch, TableStore
from tallyworks.streaming.runtime import KeyedTable, compact_appends, follow

ACCEPTED = "accepted"
ACCEPTED_ORDERS = "accepted_orders"
QUARANTINED_ORDERS = "quarantined_orders"

# ship_date is optional because it is null until the order ships.
REQUIRED_ORDER_COLUMNS = (
    "order_date",
    "sku",
    "ordered_qty",
    "shipped_qty",
    "promised_date",
)


def _balances_table(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "order_balances", ["order_id"])


def follow_balances(
    sales: DataFrame, receipts: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains the balance of each order.

    The two streams are unioned and aggregated by order instead of joined. This limits state to one small row per
    order and counts receipts whether they arrive before their order or long after it.
    """
    balances_table = _balances_table(TableStore(sales.sparkSession, output_dir))
    entries = union_by_name(
        [
            sales.selectExpr(
                "order_id",
                "order_date",
                f"{LINE_REVENUE_SQL} AS revenue",
                "true AS is_sale",
            ),
            receipts.filter("order_id IS NOT NULL").select(
                "order_id", "receipt_date", "cash_received"
            ),
        ]
    )
    totals = entries.groupBy("order_id").agg(
        expr("count_if(is_sale) AS sales_lines"),
        expr("min(order_date) AS order_date"),
        money_sum("revenue").alias("order_value"),
        money_sum("cash_received").alias("total_collected"),
        expr("max(receipt_date) AS last_receipt_date"),
    )
    return follow(
        totals, lambda batch_df, _: balances_table.upsert(batch_df), output_dir, every
    )


def open_balances(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the orders written by ``follow_balances`` that have an outstanding balance."""
    balances = _balances_table(TableStore(spark, output_dir)).read()
    return balances.filter(
        "sales_lines > 0 AND order_value > total_collected"
    ).selectExpr(
        "order_id",
        "order_date",
        "order_value",
        "total_collected",
        "order_value - total_collected AS remaining_balance",
        "last_receipt_date",
    )


def validate_orders(orders: DataFrame, skus: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule each order fails, or ``accepted``."""
    verdict_sql = f"""
        CASE WHEN {" OR ".join(f"{name} IS NULL" for name in REQUIRED_ORDER_COLUMNS)} THEN 'missing_field'
             WHEN known IS NULL THEN 'unknown_sku'
             WHEN shipped_qty > ordered_qty THEN 'shipped_over_ordered'
             WHEN ship_date < order_date THEN 'shipped_before_order'
             ELSE '{ACCEPTED}'
        END AS verdict"""
    known_skus = skus.withColumn("known", lit(True))
    return lookup_join(orders, known_skus, "sku", "left").selectExpr(
        *orders.columns, verdict_sql
    )


def follow_order_quality(
    orders: DataFrame, products: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that appends valid orders to the accepted table and quarantines invalid ones.

    Both appends are committed together, once per micro-batch. The product master is read once, at stream startup.
    """
    store = TableStore(orders.sparkSession, output_dir)
    skus = materialize(distinct_skus(products))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_orders(batch_df, skus)
        is_valid = col("verdict") == ACCEPTED
        outputs = {
            ACCEPTED_ORDERS: validated.filter(is_valid).drop("verdict"),
            QUARANTINED_ORDERS: validated.filter(~is_valid),
        }
        store.write(append=outputs, batch=Batch("order_stream", batch_id))
        for table in outputs:
            compact_appends(store, table, batch_id + 1)

    return follow(orders, write_batch, output_dir, every)


def order_verdicts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the orders written by ``follow_order_quality`` by order date and verdict."""
    store = TableStore(spark, output_dir)
    orders = union_by_name(
        [
            store[ACCEPTED_ORDERS].withColumn("verdict", lit(ACCEPTED)),
            store[QUARANTINED_ORDERS],
        ]
    )
    return orders.groupBy("order_date", "verdict").agg(expr("count(*) AS records"))

"""Accounts receivable reports. Sales and receipts are aggregated per order before joining to avoid fan-out."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    lead,
    least,
    lit,
)

from tallyworks.finance.sales import LINE_REVENUE_SQL, month_start
from tallyworks.functions.numbers import MONEY_TYPE, money_sum
from tallyworks.operators.joins import union_by_name
from tallyworks.operators.ordering import with_rank

DEFAULT_AS_OF = date(2024, 12, 31)

CURRENT, *PAST_DUE = BUCKETS = (
    "Current",
    "1-30 Days Past Due",
    "31-60 Days Past Due",
    "61+ Days Past Due",
)

# The due date as days since the epoch, because extreme payment terms would overflow the date type.
DUE_DAY_SQL = "(unix_date(order_date) + CAST(payment_terms_days AS BIGINT))"


def order_totals(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate sales per order: earliest date, longest payment terms, total value and any ``extra_aggs``."""
    return sales.groupBy("order_id").agg(
        expr("min(order_date) AS order_date"),
        expr("coalesce(max(payment_terms_days), 0) AS payment_terms_days"),
        money_sum(LINE_REVENUE_SQL).alias("order_value"),
        *extra_aggs,
    )


def receipt_totals(receipts: DataFrame) -> DataFrame:
    """Aggregate receipts per order: total collected, receipt count and latest receipt date."""
    return receipts.groupBy("order_id").agg(
        money_sum("cash_received").alias("total_collected"),
        expr("count(*) AS receipt_count"),
        expr("max(receipt_date) AS last_receipt_date"),
    )


def receipts_by_order_month(sales: DataFrame, receipts: DataFrame) -> DataFrame:
    """Sum collected cash by the month of each order's earliest date, regardless of receipt date."""
    paid_orders = order_totals(sales).join(receipt_totals(receipts), "order_id")
    by_month = paid_orders.groupBy(month_start("order_date").alias("month"))
    return by_month.agg(money_sum("total_collected").alias("total_collected"))


def reconcile_orders(sales: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each order's balance and status, using a full outer join so totals reconcile with both tables."""
    status_sql = """
        CASE WHEN NOT has_order THEN 'no_order'
             WHEN order_value = total_collected THEN 'settled'
             WHEN order_value < total_collected THEN 'overpaid'
             WHEN total_collected = 0 THEN 'unpaid'
             ELSE 'partial'
        END AS status"""
    return (
        order_totals(sales)
        .join(receipt_totals(receipts), "order_id", "full")
        .withColumn("has_order", expr("order_value IS NOT NULL"))
        .fillna(0, ["order_value", "total_collected", "receipt_count"])
        .selectExpr(
            "order_id",
            "order_value",
            "total_collected",
            "order_value - total_collected AS balance",
            "receipt_count",
            status_sql,
            "datediff(last_receipt_date, order_date) AS days_to_last_receipt",
        )
    )


def aging_bucket(young: str) -> str:
    """Return SQL that maps ``days_outstanding`` to an aging bucket. ``young`` is the label for 0 days or fewer."""
    return f"""
        CASE WHEN days_outstanding <= 0 THEN '{young}'
             WHEN days_outstanding <= 30 THEN '{PAST_DUE[0]}'
             WHEN days_outstanding <= 60 THEN '{PAST_DUE[1]}'
             ELSE '{PAST_DUE[2]}'
        END"""


def _age_open_balances(
    balances: DataFrame, receipts: DataFrame, as_of: date, days_sql: str, young: str
) -> DataFrame:
    """Keep the balances that exceed their order's receipts and assign each an aging bucket."""
    return (
        balances.join(receipt_totals(receipts), "order_id", "left")
        .fillna(0, ["total_collected"])
        .filter("order_value > total_collected")
        .withColumn("as_of_date", lit(as_of))
        .selectExpr(
            "order_id",
            "order_date",
            "order_value AS original_order_value",
            "total_collected",
            "order_value - total_collected AS remaining_balance",
            "as_of_date",
            f"{days_sql} AS days_outstanding",
        )
        .withColumn("aging_bucket", expr(aging_bucket(young)))
    )


def aging(
    sales: DataFrame, receipts: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the standard aging report: open balances by order, date and payment terms, aged from the order date.

    All receipts, regardless of date, are applied to every row of their order. Balances less than one day old
    fall into the last bucket. For collections, use ``past_due``.
    """
    order_value = expr(f"CAST(sum({LINE_REVENUE_SQL}) AS {MONEY_TYPE}) AS order_value")
    balances = sales.groupBy("order_id", "order_date", "payment_terms_days").agg(
        order_value
    )
    return _age_open_balances(
        balances,
        receipts,
        as_of,
        "datediff(as_of_date, order_date)",
        young=PAST_DUE[-1],
    )


def past_due(
    sales: DataFrame, receipts: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each open order's balance (sales minus receipts through ``as_of``), aged from its due date."""
    orders = order_totals(sales.filter(col("order_date") <= as_of))
    receipts_to_date = receipts.filter(col("receipt_date") <= as_of)
    return _age_open_balances(
        orders,
        receipts_to_date,
        as_of,
        f"unix_date(as_of_date) - {DUE_DAY_SQL}",
        young=CURRENT,
    )


def customer_aging(
    open_orders: DataFrame, order_customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate ``past_due`` output per customer, flag credit limit breaches and rank by overdue balance.

    Duplicate keys in the customer tables resolve to the maximum value. Orders without a customer form one row.
    """
    customer_lookup = order_customers.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id")
    )
    account_aggs = [
        F.max(name).alias(name) for name in ("customer_name", "credit_limit")
    ]
    bucket_by_column = dict(
        zip(
            ("current_balance", "past_due_1_30", "past_due_31_60", "past_due_61_plus"),
            BUCKETS,
        )
    )
    amounts = {"open_balance": "remaining_balance"} | {
        name: f"IF(aging_bucket = '{bucket}', remaining_balance, 0)"
        for name, bucket in bucket_by_column.items()
    }
    balances = (
        open_orders.join(customer_lookup, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS open_orders"),
            *(money_sum(amount).alias(name) for name, amount in amounts.items()),
        )
        .join(accounts.groupBy("customer_id").agg(*account_aggs), "customer_id", "left")
        .select("customer_id", "customer_name", "credit_limit", "open_orders", *amounts)
        .withColumn("over_limit", expr("open_balance > credit_limit"))
    )
    sort_order = [
        expr("open_balance - current_balance").desc(),
        asc_nulls_last("customer_id"),
    ]
    return with_rank(balances, sort_order, "collection_rank").select(
        *balances.columns, "collection_rank"
    )


def month_end_aging(sales: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return open orders and balances per bucket at each month end, aged from due dates using receipts to date.

    An order's balance is constant between payment months. These intervals are aggregated by month range and due
    date before being exploded into months, which avoids generating one row per order per month.
    """
    orders = order_totals(sales).filter("order_date IS NOT NULL")
    events = union_by_name(
        [
            orders.selectExpr(
                "order_id",
                "trunc(order_date, 'month') AS month",
                "order_value AS change",
                f"{DUE_DAY_SQL} AS due_day",
            ),
            receipts.filter("receipt_date IS NOT NULL AND order_id IS NOT NULL")
            .groupBy("order_id", month_start("receipt_date").alias("month"))
            .agg((-money_sum("cash_received")).alias("change")),
        ]
    )
    # Prepayments sort before the order event that carries the due date, so they don't start an interval.
    order_window = Window.partitionBy("order_id").orderBy(
        "month", desc_nulls_last("due_day")
    )
    running_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    final_month = orders.selectExpr("trunc(max(order_date), 'month')").scalar()
    intervals = (
        events.select(
            col("month").alias("first_month"),
            least(add_months(lead("month").over(order_window), -1), final_month).alias(
                "last_month"
            ),
            F.max("due_day").over(running_window).alias("due_day"),
            F.sum("change").over(running_window).alias("balance"),
        )
        .filter("due_day IS NOT NULL AND balance > 0 AND first_month <= last_month")
        .groupBy("first_month", "last_month", "due_day")
        .agg(expr("count(*) AS orders"), money_sum("balance").alias("balance"))
    )
    bucket_sql = """
        CASE WHEN overdue <= 0 THEN 'Current'
             WHEN overdue <= 30 THEN '1-30'
             WHEN overdue <= 60 THEN '31-60'
             ELSE '61+'
        END AS aging_bucket"""
    return (
        intervals.withColumn(
            "later_months", expr("CAST(months_between(last_month, first_month) AS INT)")
        )
        .withColumn("step", expr("explode(sequence(0, later_months))"))
        .withColumn("as_of_date", expr("last_day(add_months(first_month, step))"))
        .withColumn("overdue", expr("unix_date(as_of_date) - due_day"))
        .groupBy("as_of_date", expr(bucket_sql))
        .agg(
            expr("sum(orders) AS open_orders"),
            money_sum("balance").alias("open_balance"),
        )
    )

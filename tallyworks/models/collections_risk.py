"""Late-payment risk model: predicts which new orders will remain unpaid past their grace period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, unix_date

from tallyworks.finance.receivables import DUE_DAY_SQL, order_totals
from tallyworks.finance.sales import LINE_REVENUE_SQL
from tallyworks.functions.numbers import money_sum
from tallyworks.models.classifier import with_predicted_probability
from tallyworks.sources.scratch import materialize

GRACE_DAYS = 30


def label_late_orders(
    sales: DataFrame, receipts: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return dated, positive-value orders with their largest line and a ``paid_late`` label.

    An order is late if its receipts don't cover it by its ``deadline``: order date plus payment terms and grace period.
    Orders made up of duplicates of a single line are flagged ``billed_twice``, since customers pay only one of them.
    """
    line_expr = f"struct({LINE_REVENUE_SQL} AS revenue, region, channel, product)"
    billed_twice = expr(
        f"count(*) > 1 AND min({line_expr}) = max({line_expr}) AS billed_twice"
    )
    orders = materialize(
        order_totals(sales, expr(f"max({line_expr}) AS main_line"), billed_twice)
        .filter("order_date IS NOT NULL AND order_value > 0")
        .withColumn("deadline", expr(f"{DUE_DAY_SQL} + {grace_days:d}"))
    )
    on_time_payments = (
        receipts.groupBy("order_id", "receipt_date")
        .agg(expr("sum(cash_received) AS cash"))
        .join(orders.select("order_id", "deadline"), "order_id")
        .filter("unix_date(receipt_date) <= deadline")
        .groupBy("order_id")
        .agg(money_sum("cash").alias("collected"))
    )
    return orders.join(on_time_payments, "order_id", "left").selectExpr(
        "* EXCEPT (collected)", "coalesce(collected, 0) < order_value AS paid_late"
    )


def predict_collection_risk(
    sales: DataFrame, receipts: DataFrame, today: date, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Score late-payment risk for orders placed on or after ``today``, training on those with an earlier deadline."""
    orders = label_late_orders(sales, receipts, grace_days)
    line_features = {
        name: col(f"main_line.{name}") for name in ("region", "channel", "product")
    }
    scored = with_predicted_probability(
        materialize(orders.filter(col("deadline") < unix_date(lit(today)))),
        orders.filter(col("order_date") >= today),
        col("paid_late"),
        line_features
        | {"terms": col("payment_terms_days"), "billed_twice": col("billed_twice")},
        {"value": col("order_value")},
        "risk",
    )
    return scored.select("order_id", "order_value", "paid_late", "risk")

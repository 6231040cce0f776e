"""Top-down weekly demand forecast per SKU.

Most SKUs have demand too intermittent to show their own trend. Total demand is therefore forecast from its recent
level and allocated to SKUs by historical share, with recent weeks weighted slightly higher.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, greatest, lit

WEEKLY_DISCOUNT = 0.98
LEVEL_WEEKS = 8


def backtest(orders: DataFrame, horizon: int = 4) -> DataFrame:
    """Forecast the last ``horizon`` weeks from earlier data, alongside actuals and a naive last-week baseline.

    Weeks are seven-day windows counted back from the latest order date.
    """
    valid_orders = orders.filter(
        "sku IS NOT NULL AND order_date IS NOT NULL AND ordered_qty IS NOT NULL"
    )
    orders_with_week = (
        valid_orders.withColumn(
            "last_day", valid_orders.selectExpr("max(order_date)").scalar()
        )
        .withColumn("days_ago", datediff("last_day", "order_date"))
        .withColumn("week", expr("days_ago DIV 7"))
    )
    is_training = f"week >= {horizon:d}"
    is_recent = f"{is_training} AND week < {horizon + LEVEL_WEEKS}"
    weighted_qty = (
        f"sum(IF({is_training}, ordered_qty * pow({WEEKLY_DISCOUNT}, week), 0))"
    )
    recent_days = f"least(max(days_ago) + 1 - {7 * horizon}, {7 * LEVEL_WEEKS})"
    weekly_level = (
        f"try_divide(7 * sum(IF({is_recent}, ordered_qty, 0)), {recent_days})"
    )
    units_per_weight = orders_with_week.selectExpr(
        f"try_divide({weekly_level}, {weighted_qty})"
    ).scalar()

    weekly_totals = ", ".join(
        f"sum(IF(week = {week}, ordered_qty, 0))" for week in range(horizon + 1)
    )
    return (
        orders_with_week.groupBy("sku")
        .agg(
            expr(f"array({weekly_totals}) AS weeks"),
            expr(f"{weighted_qty} AS weight"),
            expr(f"bool_or({is_training}) AS has_history"),
            expr("max(last_day) AS last_day"),
        )
        .filter("has_history")
        .withColumn("week", expr(f"explode(sequence(0, {horizon - 1}))"))
        .select(
            "sku",
            expr("date_sub(last_day, 7 * week + 6) AS week_start"),
            expr("weeks[week] AS actual_qty"),
            expr(f"weeks[{horizon}] AS naive_qty"),
            greatest(col("weight") * units_per_weight, lit(0.0)).alias("forecast_qty"),
        )
    )

"""Demand trends, stock policy recommendations based on demand variability, and daily order backlog.

Days without orders count as zero demand but are not materialized: statistics are derived from sums over days with orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, zeroifnull

from tallyworks.functions.numbers import safe_divide, rounded_ratio, round_score
from tallyworks.functions.text import label
from tallyworks.operators.joins import union_by_name

RECENT_DAYS = 28

# The standard normal quantile for a service level of 95 percent.
SERVICE_FACTOR = 1.645


def _with_order_age(orders: DataFrame, period: Column) -> DataFrame:
    """Add each order's ``age`` in days as of the period's last day, excluding orders placed after that day."""
    orders_with_age = orders.withColumn("period", period).withColumn(
        "age", expr("datediff(period.last_day, order_date)")
    )
    return orders_with_age.filter("age >= 0")


def trend_risk(
    tiered_skus: DataFrame,
    orders: DataFrame,
    period: Column,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Compute each SKU's least-squares trend over the period's full weeks and its days of supply at recent demand.

    ``emerging_risk`` flags SKUs outside the action tiers that would stock out within their lead time at recent demand.
    """
    if recent_days < 1:
        raise ValueError("Recent demand needs at least one day")
    weeks = "(period.days DIV 7)"
    # The week's offset from the midpoint, doubled to keep the weighted sum an integer.
    week_weight = f"{weeks} - 1 - 2 * (age DIV 7)"
    demand = (
        _with_order_age(orders, period)
        .groupBy("sku")
        .agg(
            expr(
                f"sum(IF(age DIV 7 < {weeks}, ({week_weight}) * CAST(ordered_qty AS DECIMAL(10,0)), 0)) AS moment"
            ),
            expr(f"sum(IF(age < {recent_days:d}, ordered_qty, 0)) AS recent"),
        )
    )
    scaled_stock_qty = f"CAST(total_physical_qty AS DECIMAL(19,0)) * {recent_days:d}"
    has_stockout_risk = f"recent > 0 AND {scaled_stock_qty} <= lead_time_days * CAST(recent AS DECIMAL(19,0))"
    joined = tiered_skus.join(demand, "sku", "left").fillna(0, ["moment", "recent"])
    return joined.select(
        *"sku replenishment_tier total_physical_qty reorder_point safety_stock lead_time_days".split(),
        zeroifnull(
            rounded_ratio("total_physical_qty * period.days", "ordered_total")
        ).alias("days_of_supply"),
        safe_divide("6 * moment", f"{weeks} * ({weeks} * {weeks} - 1)").alias(
            "weekly_trend"
        ),
        safe_divide("recent", f"{recent_days:d}").alias("recent_daily_demand"),
        safe_divide(scaled_stock_qty, "greatest(recent, 0)").alias(
            "recent_days_of_supply"
        ),
        expr(f"NOT action_flag AND {has_stockout_risk} AS emerging_risk"),
    )


def policy_review(
    positions: DataFrame,
    orders: DataFrame,
    period: Column,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Recommend each SKU's safety stock and reorder point from daily demand, and compute the working capital change."""
    daily_demand = (
        _with_order_age(orders, period)
        .filter("age < period.days")
        .groupBy("sku", "age")
        .agg(expr("CAST(sum(ordered_qty) AS DECIMAL(18,0)) AS demand"))
    )
    demand_sums = daily_demand.groupBy("sku").agg(
        expr("sum(demand) AS total"), expr("sum(demand * demand) AS squares")
    )
    lead_days = "greatest(lead_time_days, 0)"
    scaled_lead_demand = f"total * {lead_days}"
    safety_stock = ceil(
        round_score(
            f"{float(service_factor)!r}D * demand_stddev * sqrt({lead_days})", 9
        )
    )
    return (
        positions.join(demand_sums, "sku", "left")
        .fillna(0, ["total", "squares"])
        .withColumn("days", period["days"])
        .withColumn("demand_mean", safe_divide("total", "days"))
        .withColumn(
            "demand_stddev", expr("sqrt(days * squares - total * total) / days")
        )
        .withColumn("recommended_safety_stock", safety_stock.cast("bigint"))
        .selectExpr(
            *"sku lead_time_days safety_stock reorder_point demand_mean demand_stddev recommended_safety_stock".split(),
            f"recommended_safety_stock + ({scaled_lead_demand}) DIV days + IF(({scaled_lead_demand}) % days > 0, 1, 0)"
            " AS recommended_reorder_point",
            "CAST(recommended_safety_stock - safety_stock AS DECIMAL(19,0)) * unit_cost AS capital_change",
        )
    )


def daily_backlog(orders: DataFrame) -> DataFrame:
    """Compute the daily backlog of open and overdue orders for each customer segment.

    An order only changes the backlog when it is placed, becomes due or ships. These deltas are aggregated by day into
    running totals, which avoids expanding to one row per order per day and limits each window to one row per day.
    """
    order_intervals = (
        orders.filter("order_date IS NOT NULL")
        .groupBy(
            label(col("customer_segment")).alias("segment"),
            "order_date",
            "promised_date",
            "ship_date",
        )
        .agg(expr("count(*) AS orders"), expr("coalesce(sum(ordered_qty), 0) AS qty"))
    )
    date_range = orders.selectExpr(
        "struct(unix_date(min(order_date)) AS first, unix_date(max(order_date)) AS last)"
    ).scalar()
    order_intervals = order_intervals.withColumn("span", date_range).selectExpr(
        "segment",
        "span",
        "orders",
        "qty",
        "unix_date(order_date) AS opens",
        "greatest(opens, coalesce(unix_date(ship_date), span.last + 1)) AS closes",
        "greatest(opens, least(unix_date(promised_date), closes)) AS falls_due",
    )
    deltas = order_intervals.selectExpr(
        "segment",
        "span",
        """stack(3, opens, orders, orders, qty, 0L, falls_due, 0L, 0L, 0L, orders, closes, 0L, -orders, -qty, -orders)
           AS (day, orders_placed, open_orders, open_qty, overdue_orders)""",
    )
    segments = order_intervals.select("segment", "span").distinct()
    date_spine = segments.withColumn(
        "day", expr("explode(sequence(span.first, span.last))")
    )

    # An order date becomes the oldest open date once all earlier orders have shipped, if it still has open orders.
    preceding_window = (
        Window.partitionBy("segment")
        .orderBy("opens")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    oldest_open_changes = (
        order_intervals.groupBy("segment", "span", "opens")
        .agg(F.max("closes").alias("closes"))
        .withColumn("day", greatest("opens", F.max("closes").over(preceding_window)))
        .filter("day < closes")
        .selectExpr("segment", "span", "day", "opens AS oldest")
    )

    backlog_columns = ("open_orders", "open_qty", "overdue_orders")
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("orders_placed", *backlog_columns)
    ]
    running_window = (
        Window.partitionBy("segment")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([deltas, date_spine, oldest_open_changes])
        .filter("day <= span.last")
        .groupBy("segment", "day")
        .agg(*sum_exprs, expr("max(oldest) AS oldest"))
        .withColumns(
            {name: F.sum(name).over(running_window) for name in backlog_columns}
            | {"oldest": F.max("oldest").over(running_window)}
        )
        .selectExpr(
            "date_from_unix_date(day) AS backlog_date",
            "segment AS customer_segment",
            "orders_placed",
            *backlog_columns,
            "IF(open_orders > 0, day - oldest, NULL) AS oldest_open_days",
        )
    )

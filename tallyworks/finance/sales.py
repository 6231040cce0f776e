"""Revenue and margin reports over all sales lines, including duplicates and credit lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    lag,
    row_number,
    trunc,
)

from tallyworks.functions.numbers import rounded_percent, rounded_ratio

LINE_REVENUE_SQL = "units * unit_price"
LINE_COST_SQL = "units * unit_cost"

_MEASURES = ("revenue", "cogs", "gross_profit")


def month_start(date_col: str) -> Column:
    """Truncate a date column to the first day of the month."""
    return trunc(date_col, "month")


def gross_margin() -> Column:
    """Return total gross profit as a percentage of total revenue, or null if revenue is zero or null."""
    return rounded_percent("gross_profit", "revenue").alias("gross_margin_pct")


def with_economics(sales: DataFrame) -> DataFrame:
    """Add line-level ``revenue``, ``cogs`` and ``gross_profit``. Each is null if any of its inputs is null."""
    return sales.withColumns(
        {
            "revenue": expr(LINE_REVENUE_SQL),
            "cogs": expr(LINE_COST_SQL),
            "gross_profit": expr(f"{LINE_REVENUE_SQL} - {LINE_COST_SQL}"),
        }
    )


def sales_totals(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum revenue, cost and profit per key. Each sum ignores nulls, so profit may not equal revenue minus cost."""
    return (
        with_economics(sales)
        .groupBy(*keys)
        .agg(*(expr(f"sum({name}) AS {name}") for name in _MEASURES))
    )


def product_performance(sales: DataFrame) -> DataFrame:
    """Return revenue, cost, profit and margin per product."""
    return sales_totals(sales, "product").select("*", gross_margin())


def revenue_by(sales: DataFrame, dimension: str) -> DataFrame:
    """Sum revenue by a dimension such as region or channel, sorted by revenue descending."""
    totals = sales_totals(sales, dimension).select(dimension, "revenue")
    return totals.orderBy(desc_nulls_last("revenue"), asc_nulls_last(dimension))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Sum revenue by calendar month, excluding sales with a null order date."""
    dated_sales = sales.filter("order_date IS NOT NULL")
    return sales_totals(
        dated_sales, month_start("order_date").alias("sales_month")
    ).select("sales_month", "revenue")


def monthly_revenue_changes(sales: DataFrame) -> DataFrame:
    """Compare each month's revenue with the previous month that has sales. ``revenue_change_pct`` is a fraction."""
    return (
        monthly_revenue(sales)
        .withColumn(
            "prior_month_revenue", lag("revenue").over(Window.orderBy("sales_month"))
        )
        .withColumn("revenue_change", expr("revenue - prior_month_revenue"))
        .withColumn(
            "revenue_change_pct",
            rounded_ratio("revenue_change", "prior_month_revenue", places=4),
        )
    )


def revenue_breakdown(sales: DataFrame) -> DataFrame:
    """Compute revenue, profit, margin and rank by month, by region and by channel in a single scan of the sales."""
    base_totals = sales_totals(
        sales, month_start("order_date").alias("month"), "region", "channel"
    )
    totals = (
        base_totals.withColumn("month", col("month").cast("string"))
        .unpivot(
            ["revenue", "gross_profit"],
            ["month", "region", "channel"],
            "dimension",
            "member",
        )
        .groupBy("dimension", "member")
        .agg(expr("sum(revenue) AS revenue"), expr("sum(gross_profit) AS gross_profit"))
    )
    rank_window = Window.partitionBy("dimension").orderBy(
        desc_nulls_last("revenue"), asc_nulls_last("member")
    )
    return totals.select(
        "*",
        gross_margin(),
        row_number().over(rank_window).cast("bigint").alias("revenue_rank"),
    )

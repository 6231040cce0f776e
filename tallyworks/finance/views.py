"""Register the finance reports as temporary views so analysts can query them with SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.finance import cash_flow, receivables, sales
from tallyworks.sources.store import Tables

SALES_LINES_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW sales_lines AS
SELECT order_id, order_date, region, channel, product, units, unit_price, unit_cost, payment_terms_days,
       units * unit_price AS revenue
FROM sales_orders
WHERE order_date IS NOT NULL AND region IS NOT NULL AND units IS NOT NULL AND unit_price IS NOT NULL
"""

REGION_MONTH_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW region_month AS
SELECT region, trunc(order_date, 'month') AS month, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM sales_lines
GROUP BY ALL
"""

# Months in which a region's revenue is at least :factor times its monthly mean. Cross-multiplied to avoid division.
STRONG_MONTHS_QUERY = """
SELECT region, month, revenue, CAST(total AS DOUBLE) / months AS region_mean
FROM (
    SELECT *, CAST(sum(revenue) OVER whole AS DECIMAL(24,2)) AS total, CAST(count(*) OVER whole AS INT) AS months
    FROM region_month
    WINDOW whole AS (PARTITION BY region)
)
WHERE revenue * months >= :factor * total
"""


def create_region_views(spark: SparkSession, sales_orders: DataFrame) -> None:
    """Create or replace the ``sales_orders``, ``sales_lines`` and ``region_month`` views, in dependency order."""
    sales_orders.createOrReplaceTempView("sales_orders")
    spark.sql(SALES_LINES_VIEW)
    spark.sql(REGION_MONTH_VIEW)


def create_report_views(
    tables: Tables, as_of: date = receivables.DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """Create or replace one view for each sales, cash flow, aging and summary report, and return them by name."""
    orders = tables["sales_orders"]
    receipts = tables["cash_receipts"]
    expenses = tables["operating_expenses"]
    views = {
        "revenue_by_month": sales.monthly_revenue(orders),
        "revenue_by_region": sales.revenue_by(orders, "region"),
        "revenue_by_channel": sales.revenue_by(orders, "channel"),
        "product_performance": sales.product_performance(orders),
        "revenue_mom": sales.monthly_revenue_changes(orders),
        "monthly_cash_flow": cash_flow.cash_flow(
            cash_flow.monthly_ledger(orders, receipts, expenses)
        ),
        "receivables_aging": receivables.aging(orders, receipts, as_of),
        "management_summary": cash_flow.management_summary(orders, receipts, expenses),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views

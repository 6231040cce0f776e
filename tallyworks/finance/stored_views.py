"""The four order-to-cash reports in Spark SQL, because persistent catalog views must be defined in SQL."""

from datetime import date

from tallyworks.finance.receivables import DEFAULT_AS_OF, PAST_DUE, aging_bucket
from tallyworks.functions.numbers import MONEY_TYPE, rounded_ratio_sql

_GROSS_MARGIN_SQL = rounded_ratio_sql("100 * gross_profit", "revenue")

PRODUCT_PERFORMANCE = f"""
SELECT *, {_GROSS_MARGIN_SQL} AS gross_margin_pct
FROM (
    SELECT product, sum(revenue) AS revenue, sum(cogs) AS cogs, sum(gross_profit) AS gross_profit
    FROM {{db}}.sales_orders
    GROUP BY product
)
"""

# Monthly sales, receipt and expense totals, limited to months with sales.
_MONTHLY_TOTALS_SQL = f"""
SELECT *, cash_received - operating_expenses AS operating_cash_flow,
       sum(cash_received - operating_expenses) OVER (ORDER BY month) AS cumulative_operating_cash_flow
FROM (
    SELECT trunc(day, 'month') AS month,
           CAST(sum(revenue) AS {MONEY_TYPE}) AS revenue,
           CAST(sum(cogs) AS {MONEY_TYPE}) AS cogs,
           CAST(sum(gross_profit) AS {MONEY_TYPE}) AS gross_profit,
           CAST(nvl(sum(received), 0) AS {MONEY_TYPE}) AS cash_received,
           CAST(nvl(sum(spent), 0) AS {MONEY_TYPE}) AS operating_expenses
    FROM (
        SELECT order_date AS day, true AS is_sale, revenue, cogs, gross_profit, NULL AS received, NULL AS spent
        FROM {{db}}.sales_orders
        UNION ALL SELECT receipt_date, false, NULL, NULL, NULL, cash_received, NULL FROM {{db}}.cash_receipts
        UNION ALL SELECT expense_date, false, NULL, NULL, NULL, NULL, amount FROM {{db}}.operating_expenses
    )
    WHERE day IS NOT NULL
    GROUP BY 1
    HAVING bool_or(is_sale)
)
"""

CASH_FLOW_SUMMARY = f"""
SELECT month, revenue AS revenue_booked, cash_received, operating_expenses, operating_cash_flow,
       revenue - cash_received AS sales_booked_minus_cash_received, cumulative_operating_cash_flow
FROM ({_MONTHLY_TOTALS_SQL})
"""

_RECEIPT_TOTALS_SQL = f"""
SELECT order_id, CAST(sum(cash_received) AS {MONEY_TYPE}) AS collected FROM {{db}}.cash_receipts GROUP BY order_id
"""

MONTHLY_FINANCIAL_SUMMARY = f"""
WITH orders AS (
    SELECT order_id, trunc(min(order_date), 'month') AS month FROM {{db}}.sales_orders GROUP BY order_id
), paid AS (
    SELECT month, CAST(sum(collected) AS {MONEY_TYPE}) AS collected
    FROM orders JOIN ({_RECEIPT_TOTALS_SQL}) USING (order_id)
    GROUP BY month
)
SELECT month, revenue, cogs, gross_profit, {_GROSS_MARGIN_SQL} AS gross_margin_pct,
       cash_received, operating_expenses, operating_cash_flow,
       nvl(revenue, 0) - nvl(collected, 0) AS sales_not_collected, cumulative_operating_cash_flow
FROM ({_MONTHLY_TOTALS_SQL}) LEFT JOIN paid USING (month)
"""


def receivables_aging(as_of: date) -> str:
    return f"""
    WITH balances AS (
        SELECT order_id, order_date, CAST(sum(revenue) AS {MONEY_TYPE}) AS original_order_value
        FROM {{db}}.sales_orders
        GROUP BY order_id, order_date, payment_terms_days
    ), aged AS (
        SELECT order_id, order_date, original_order_value, nvl(collected, 0) AS total_collected,
               original_order_value - nvl(collected, 0) AS remaining_balance,
               DATE '{as_of}' AS as_of_date, datediff(DATE '{as_of}', order_date) AS days_outstanding
        FROM balances LEFT JOIN ({_RECEIPT_TOTALS_SQL}) USING (order_id)
    )
    SELECT *, {aging_bucket(young=PAST_DUE[-1])} AS aging_bucket FROM aged WHERE remaining_balance > 0
    """


def build_view_queries(as_of: date = DEFAULT_AS_OF) -> dict[str, str]:
    """Return the report queries by view name. ``{db}`` is a placeholder for the database with the loaded tables."""
    return {
        "monthly_financial_summary": MONTHLY_FINANCIAL_SUMMARY,
        "product_performance": PRODUCT_PERFORMANCE,
        "cash_flow_summary": CASH_FLOW_SUMMARY,
        "receivables_aging": receivables_aging(as_of),
    }

"""Finance report queries. Each reads from a directory of source tables."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyworks.finance import (
    budgets,
    cash_flow,
    receivables,
    sales,
    service_costs,
    views,
)
from tallyworks.finance.receivables import DEFAULT_AS_OF
from tallyworks.functions.numbers import decimals_to_doubles
from tallyworks.sources.schemas import FINANCE_SCHEMAS
from tallyworks.sources.tables import open_tables


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["sales_orders"]


def _load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    tables = open_tables(spark, data_dir)
    return [tables[name] for name in table_names]


def order_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line with its revenue, cost of goods sold and gross profit."""
    return decimals_to_doubles(sales.with_economics(_load_sales(spark, data_dir)))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in chronological order."""
    return decimals_to_doubles(
        sales.monthly_revenue(_load_sales(spark, data_dir)).orderBy("sales_month")
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per region, sorted by revenue descending."""
    return decimals_to_doubles(sales.revenue_by(_load_sales(spark, data_dir), "region"))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per sales channel, sorted by revenue descending."""
    return decimals_to_doubles(
        sales.revenue_by(_load_sales(spark, data_dir), "channel")
    )


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, profit and margin by month, region and channel, ranked by revenue within each dimension."""
    return decimals_to_doubles(sales.revenue_breakdown(_load_sales(spark, data_dir)))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost, gross profit and margin per product."""
    return decimals_to_doubles(sales.product_performance(_load_sales(spark, data_dir)))


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and its change from the previous month with sales."""
    return decimals_to_doubles(
        sales.monthly_revenue_changes(_load_sales(spark, data_dir))
    )


def monthly_cash_flow(
    spark: SparkSession, data_dir: str, all_months: bool = False
) -> DataFrame:
    """Compute monthly booked sales, cash received, expenses and cumulative operating cash flow."""
    ledger = cash_flow.monthly_ledger(*_load_tables(spark, data_dir, *FINANCE_SCHEMAS))
    return decimals_to_doubles(cash_flow.cash_flow(ledger, all_months=all_months))


def management_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main monthly report: revenue, margin, cash flow and uncollected sales."""
    return decimals_to_doubles(
        cash_flow.management_summary(*_load_tables(spark, data_dir, *FINANCE_SCHEMAS))
    )


def expense_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of monthly operating expenses."""
    return decimals_to_doubles(
        cash_flow.expense_shares(*_load_tables(spark, data_dir, "operating_expenses"))
    )


def cash_flow_scenarios(
    spark: SparkSession,
    data_dir: str,
    delay_days: int = 30,
    expense_factor: Decimal = Decimal("1.1"),
) -> DataFrame:
    """Compute cash flow for the baseline, late-payment and higher-expense scenarios, flagging negative months."""
    receipts, expenses = _load_tables(
        spark, data_dir, "cash_receipts", "operating_expenses"
    )
    return decimals_to_doubles(
        cash_flow.scenarios(receipts, expenses, delay_days, expense_factor)
    )


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date budget variance per operating expense category."""
    expense_budgets, expenses = _load_tables(
        spark, data_dir, "expense_budgets", "operating_expenses"
    )
    return decimals_to_doubles(budgets.budget_variance(expense_budgets, expenses))


def cost_to_serve(
    spark: SparkSession,
    data_dir: str,
    freight: Sequence[str] = service_costs.FREIGHT_CATEGORIES,
    labor: Sequence[str] = service_costs.LABOR_CATEGORIES,
) -> DataFrame:
    """Compute contribution by customer, product, region and channel after allocating freight and labor costs."""
    sources = _load_tables(
        spark, data_dir, "sales_orders", "operating_expenses", "order_customers"
    )
    return decimals_to_doubles(service_costs.cost_to_serve(*sources, freight, labor))


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of_date: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return orders with an open balance, including days outstanding and aging bucket on ``as_of_date``."""
    orders, receipts = _load_tables(spark, data_dir, "sales_orders", "cash_receipts")
    return decimals_to_doubles(receivables.aging(orders, receipts, as_of_date))


def receivables_past_due(
    spark: SparkSession, data_dir: str, as_of_date: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return a snapshot of open orders on ``as_of_date``, aged from their due dates, for payment reminders."""
    orders, receipts = _load_tables(spark, data_dir, "sales_orders", "cash_receipts")
    return decimals_to_doubles(receivables.past_due(orders, receipts, as_of_date))


def customer_aging(
    spark: SparkSession, data_dir: str, as_of_date: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's aged balances on ``as_of_date``, with credit limit status and collection rank."""
    open_orders = receivables.past_due(
        *_load_tables(spark, data_dir, "sales_orders", "cash_receipts"), as_of_date
    )
    customer_tables = _load_tables(
        spark, data_dir, "order_customers", "customer_accounts"
    )
    return decimals_to_doubles(
        receivables.customer_aging(open_orders, *customer_tables)
    )


def receivables_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open receivables by aging bucket at each month end."""
    return decimals_to_doubles(
        receivables.month_end_aging(
            *_load_tables(spark, data_dir, "sales_orders", "cash_receipts")
        )
    )


def order_receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order values with cash receipts, including overpayments and unmatched receipts."""
    return decimals_to_doubles(
        receivables.reconcile_orders(
            *_load_tables(spark, data_dir, "sales_orders", "cash_receipts")
        )
    )


def sql_over_views(
    spark: SparkSession,
    data_dir: str,
    question: str = views.STRONG_MONTHS_QUERY,
    factor: Decimal = Decimal("1.1"),
) -> DataFrame:
    """Run a SQL query on the regional views, binding ``:factor``. Defaults to each region's high-revenue months."""
    views.create_region_views(spark, _load_sales(spark, data_dir))
    return decimals_to_doubles(spark.sql(question, args={"factor": factor}))

"""Monthly cash flow. Sources are pre-aggregated by month, so running totals operate on one row per month."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr, row_number

from tallyworks.finance.receivables import receipts_by_order_month
from tallyworks.finance.sales import gross_margin, month_start, with_economics
from tallyworks.functions.numbers import MONEY_TYPE, money_sum, percent
from tallyworks.operators.joins import union_by_name

CASH_FLOW_COLUMNS = (
    "month",
    "revenue AS revenue_booked",
    "cash_received",
    "operating_expenses",
    "operating_cash_flow",
    "revenue - cash_received AS sales_booked_minus_cash_received",
    "cumulative_operating_cash_flow",
)


def _cumulative_flow(*partition_cols: str) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("operating_cash_flow").over(running_window)


def sum_ledgers(*ledgers: DataFrame) -> DataFrame:
    """Union ledgers and sum them by month. Missing sales amounts stay null; missing cash amounts default to 0."""
    return (
        union_by_name(ledgers)
        .filter("month IS NOT NULL")
        .groupBy("month")
        .agg(
            expr("coalesce(sum(sales_lines), 0) AS sales_lines"),
            *(
                expr(f"CAST(sum({name}) AS {MONEY_TYPE}) AS {name}")
                for name in ("revenue", "cogs", "gross_profit")
            ),
            *(
                money_sum(name).alias(name)
                for name in ("cash_received", "operating_expenses")
            ),
        )
    )


def monthly_ledger(
    sales: DataFrame, receipts: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Aggregate sales, receipts and expenses for each month with activity. Rows with a null date are excluded."""
    sales_by_month = with_economics(sales).groupBy(
        month_start("order_date").alias("month")
    )
    receipts_by_month = receipts.groupBy(month_start("receipt_date").alias("month"))
    expenses_by_month = expenses.groupBy(month_start("expense_date").alias("month"))
    return sum_ledgers(
        sales_by_month.agg(
            expr("count(*) AS sales_lines"),
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("revenue", "cogs", "gross_profit")
            ),
        ),
        receipts_by_month.agg(expr("sum(cash_received) AS cash_received")),
        expenses_by_month.agg(expr("sum(amount) AS operating_expenses")),
    )


def _with_cash_flows(ledger: DataFrame, all_months: bool) -> DataFrame:
    reported_months = ledger if all_months else ledger.filter("sales_lines > 0")
    cash_flows = reported_months.withColumn(
        "operating_cash_flow", expr("cash_received - operating_expenses")
    )
    return cash_flows.withColumn("cumulative_operating_cash_flow", _cumulative_flow())


def cash_flow(ledger: DataFrame, *, all_months: bool = False) -> DataFrame:
    """Return monthly booked sales, cash inflows and outflows, and cumulative operating cash flow.

    Months without sales are excluded from both the output and the running total unless ``all_months`` is true.
    """
    return _with_cash_flows(ledger, all_months).selectExpr(*CASH_FLOW_COLUMNS)


def management_summary(
    sales: DataFrame,
    receipts: DataFrame,
    expenses: DataFrame,
    *,
    all_months: bool = False,
) -> DataFrame:
    """Compute monthly margin, cash flow and the uncollected balance of each month's sales."""
    ledger = monthly_ledger(sales, receipts, expenses).join(
        receipts_by_order_month(sales, receipts), "month", "left"
    )
    return _with_cash_flows(ledger, all_months).select(
        "month",
        "revenue",
        "cogs",
        "gross_profit",
        gross_margin(),
        "cash_received",
        "operating_expenses",
        "operating_cash_flow",
        expr(
            "coalesce(revenue, 0) - coalesce(total_collected, 0) AS sales_not_collected"
        ),
        "cumulative_operating_cash_flow",
    )


def expense_shares(expenses: DataFrame) -> DataFrame:
    """Compute each expense category's monthly amount, share and rank. Amounts are net of refunds."""
    month_window = Window.partitionBy("month")
    rank_window = month_window.orderBy(
        desc("amount"), asc_nulls_last("expense_category")
    )
    return (
        expenses.filter("expense_date IS NOT NULL")
        .groupBy(month_start("expense_date").alias("month"), "expense_category")
        .agg(expr("count(*) AS expense_count"), money_sum("amount").alias("amount"))
        .withColumn("month_total", F.sum("amount").over(month_window))
        .withColumn("share_pct", percent("amount", "month_total"))
        .withColumn("category_rank", row_number().over(rank_window).cast("bigint"))
        .drop("month_total")
    )


def scenarios(
    receipts: DataFrame,
    expenses: DataFrame,
    delay_days: int = 30,
    expense_factor: Decimal = Decimal("1.1"),
) -> DataFrame:
    """Compute monthly cash flow under four scenarios: baseline, delayed receipts, scaled expenses, and both."""
    factor = Decimal(str(expense_factor))
    scenario_params = {
        "base": (0, Decimal(1)),
        "slow_collections": (delay_days, Decimal(1)),
        "higher_expenses": (0, factor),
        "both": (delay_days, factor),
    }
    scenario_structs = ", ".join(
        f"named_struct('scenario', '{name}', 'delay', {delay:d}, 'factor', CAST({scale:f} AS DECIMAL(12,8)))"
        for name, (delay, scale) in scenario_params.items()
    )
    transactions = [
        receipts.filter("cash_received IS NOT NULL").selectExpr(
            "receipt_date AS day", "true AS is_receipt", "cash_received AS amount"
        ),
        expenses.filter("amount IS NOT NULL").selectExpr(
            "expense_date AS day", "false AS is_receipt", "amount"
        ),
    ]
    daily_totals = (
        union_by_name(transactions)
        .filter("day IS NOT NULL")
        .groupBy("day", "is_receipt")
        .agg(expr("CAST(sum(amount) AS DECIMAL(24,2)) AS amount"))
    )
    return (
        daily_totals.selectExpr("*", f"inline(array({scenario_structs}))")
        .groupBy(
            "scenario",
            expr("trunc(date_add(day, IF(is_receipt, delay, 0)), 'month') AS month"),
        )
        .agg(
            expr(
                "CAST(sum(IF(is_receipt, amount, 0)) AS DECIMAL(28,2)) AS cash_received"
            ),
            expr(
                "CAST(sum(IF(is_receipt, 0, amount * factor)) AS DECIMAL(36,10)) AS operating_expenses"
            ),
        )
        .withColumn("operating_cash_flow", expr("cash_received - operating_expenses"))
        .withColumn("cumulative_operating_cash_flow", _cumulative_flow("scenario"))
        .withColumn("under_pressure", expr("operating_cash_flow < 0"))
    )

"""Budget variance analysis for operating expenses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, year

from tallyworks.finance.sales import month_start
from tallyworks.functions.numbers import money_sum, percent
from tallyworks.operators.joins import union_by_name


def budget_variance(budgets: DataFrame, expenses: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date variance (actual minus budget) for each month and category in either table."""
    entries = union_by_name(
        [
            budgets.select(
                month_start("budget_month").alias("month"),
                "expense_category",
                "budget_amount",
            ).withColumn("is_budget", lit(True)),
            expenses.select(
                month_start("expense_date").alias("month"), "expense_category", "amount"
            ),
        ]
    )
    status_sql = """
        CASE WHEN budget_lines = 0 THEN 'unbudgeted'
             WHEN variance_amount > 0 THEN 'over'
             WHEN variance_amount < 0 THEN 'under'
             ELSE 'on_budget'
        END AS status"""
    ytd_window = Window.partitionBy("expense_category", year("month")).orderBy("month")
    return (
        entries.filter("month IS NOT NULL")
        .groupBy("month", "expense_category")
        .agg(
            money_sum("budget_amount").alias("budget_amount"),
            money_sum("amount").alias("actual_amount"),
            count("is_budget").alias("budget_lines"),
        )
        .withColumn("variance_amount", expr("actual_amount - budget_amount"))
        .select(
            "*",
            percent("variance_amount", "budget_amount").alias("variance_pct"),
            F.sum("variance_amount").over(ytd_window).alias("ytd_variance_amount"),
            expr(status_sql),
        )
        .drop("budget_lines")
    )

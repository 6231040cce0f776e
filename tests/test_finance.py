"""Tests for finance business rules and their options, using small datasets that can be verified by hand."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyworks.finance import budgets, cash_flow, queries, receivables, sales
from tests.messy_tables import ACCOUNT_SCHEMA, BUDGET_SCHEMA, OWNER_SCHEMA
from tests.support import assert_same_rows, by_key, make_df, tuples

AS_OF = date(2024, 12, 31)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


def make_sales_df(spark, *lines):
    """Build sales lines from (order_id, order_date, unit_price, terms) tuples, each one unit with a cost of 60."""
    rows = [
        (order_id, order_date, "r", "c", "p", 1, price, 60, terms)
        for order_id, order_date, price, terms in lines
    ]
    return make_df(spark, "sales_orders", rows)


def make_receipts_df(spark, *payments):
    return make_df(spark, "cash_receipts", [("R", *payment) for payment in payments])


def make_expenses_df(spark, *expenses):
    return make_df(
        spark,
        "operating_expenses",
        [("E", expense_date, "rent", "r", amount) for expense_date, amount in expenses],
    )


@pytest.mark.parametrize(
    "report, grace, youngest",
    [(receivables.aging, 0, "61+"), (receivables.past_due, 30, "Current")],
)
def test_aging_bucket_boundaries(spark, report, grace, youngest):
    expected = {
        -1: youngest,
        0: youngest,
        1: "1-30",
        30: "1-30",
        31: "31-60",
        60: "31-60",
        61: "61+",
    }
    orders_df = make_sales_df(
        spark, *((str(age), AS_OF - timedelta(age + grace), 10, 30) for age in expected)
    )
    aging_df = report(orders_df, make_receipts_df(spark), AS_OF)
    buckets = by_key(aging_df, "days_outstanding", "aging_bucket")
    assert {
        age: bucket.removesuffix(" Days Past Due") for age, bucket in buckets.items()
    } == expected


def test_past_due_applies_payment_terms_and_ignores_receipts_after_as_of_date(spark):
    orders_df = make_sales_df(spark, ("O", AS_OF - timedelta(40), 100, 30))
    receipts_df = make_receipts_df(
        spark, ("O", AS_OF, 25), ("O", AS_OF + timedelta(1), 75)
    )
    assert receivables.aging(orders_df, receipts_df, AS_OF).isEmpty()
    past_due_df = receivables.past_due(orders_df, receipts_df, AS_OF)
    assert tuples(past_due_df, "remaining_balance", "days_outstanding") == [(75, 10)]


def test_multi_date_order_balance_is_sales_minus_receipts(spark):
    orders_df = make_sales_df(
        spark,
        ("O", JANUARY, 100, 0),
        ("O", FEBRUARY, 100, 30),
        ("never", JANUARY, 1, 2**31 - 1),
    )
    past_due_df = receivables.past_due(
        orders_df, make_receipts_df(spark, ("O", MARCH, 100)), MARCH
    )
    actual_df = past_due_df.select(
        "order_id", "remaining_balance", "days_outstanding", "aging_bucket"
    )
    assert_same_rows(
        actual_df,
        [("O", 100, 30, "1-30 Days Past Due"), ("never", 1, 60 - 2**31 + 1, "Current")],
    )


def test_past_due_balances_reconcile_with_source_tables(spark, medium_dir):
    balances = Counter()
    for line in spark.read.parquet(f"{medium_dir}/sales_orders.parquet").collect():
        if line.order_date and line.order_date <= AS_OF:
            balances[line.order_id] += (line.units or 0) * (line.unit_price or 0)
    for receipt in spark.read.parquet(f"{medium_dir}/cash_receipts.parquet").collect():
        if (
            receipt.order_id in balances
            and receipt.receipt_date
            and receipt.receipt_date <= AS_OF
        ):
            balances[receipt.order_id] -= receipt.cash_received or 0
    actual = by_key(
        queries.receivables_past_due(spark, medium_dir), "order_id", "remaining_balance"
    )
    assert actual == {
        order_id: float(balance)
        for order_id, balance in balances.items()
        if balance > 0
    }


def test_customers_rank_by_overdue_balance_without_netting_overpayments_across_orders(
    spark,
):
    lines = [
        ("old", JANUARY, 50, 0),
        ("new", APRIL, 500, 0),
        ("overpaid", JANUARY, 5, 0),
        ("stray", MARCH, 50, 1),
    ]
    past_due_df = receivables.past_due(
        make_sales_df(spark, *lines),
        make_receipts_df(spark, ("overpaid", MARCH, 99)),
        APRIL,
    )
    order_customers_df = make_df(
        spark,
        OWNER_SCHEMA,
        [("old", 1), ("old", 7), ("old", 7), ("new", 7), ("overpaid", 7)],
    )
    accounts_df = make_df(
        spark, ACCOUNT_SCHEMA, [(7, "Ash", 549.99), (7, "Birch", None), (1, "Cedar", 0)]
    )
    assert_same_rows(
        receivables.customer_aging(past_due_df, order_customers_df, accounts_df),
        [
            (7, "Birch", Decimal("549.99"), 2, 550, 500, 0, 0, 50, True, 1),
            (None, None, None, 1, 50, 0, 50, 0, 0, None, 2),
        ],
    )


def test_cumulative_budget_variance_resets_each_year(spark):
    december = date(2023, 12, 1)
    lines = [
        (december, 5),
        (JANUARY, 10),
        (date(2024, 1, 20), 10),
        (MARCH, None),
        (APRIL, 4),
        (None, 99),
    ]
    budget_df = make_df(
        spark,
        BUDGET_SCHEMA,
        [(1, month, "rent", "c", amount) for month, amount in lines],
    )
    variance_df = budgets.budget_variance(
        budget_df,
        make_expenses_df(spark, (JANUARY, 30), (JANUARY, -5), (FEBRUARY, 2), (None, 9)),
    )
    assert tuples(variance_df.drop("expense_category").orderBy("month")) == [
        (december, 5, 0, -5, -100, -5, "under"),
        (JANUARY, 20, 25, 5, 25, 5, "over"),
        (FEBRUARY, 0, 2, 2, None, 7, "unbudgeted"),
        (MARCH, 0, 0, 0, None, 7, "on_budget"),
        (APRIL, 4, 0, -4, -100, 3, "under"),
    ]


def test_reconcile_orders_assigns_status_by_balance(spark):
    orders_df = make_sales_df(
        spark,
        *(
            (name, JANUARY, 10, 0)
            for name in ("settled", "overpaid", "unpaid", "partial")
        ),
    )
    receipts_df = make_receipts_df(
        spark,
        ("settled", MARCH, 10),
        ("overpaid", MARCH, 11),
        ("partial", MARCH, 1),
        (None, MARCH, 5),
    )
    statuses = by_key(
        receivables.reconcile_orders(orders_df, receipts_df), "order_id", "status"
    )
    assert statuses == {
        None: "no_order",
        **{name: name for name in ("settled", "overpaid", "unpaid", "partial")},
    }


def test_month_end_aging_reflects_prepayments_settlements_and_refunds(spark):
    orders_df = make_sales_df(
        spark, ("O", date(2024, 1, 31), 100, 0), ("free", APRIL, 0, 0)
    )
    receipts_df = make_receipts_df(
        spark,
        ("O", date(2023, 11, 5), 30),
        ("O", MARCH, 70),
        ("O", APRIL, -5),
        ("O", None, 999),
    )
    expected = [
        (date(2024, 1, 31), "Current", 1, 70),
        (date(2024, 2, 29), "1-30", 1, 70),
        (date(2024, 4, 30), "61+", 1, 5),
    ]
    assert (
        sorted(tuples(receivables.month_end_aging(orders_df, receipts_df))) == expected
    )


def test_order_with_max_int_payment_terms_stays_current(spark):
    aging_df = receivables.month_end_aging(
        make_sales_df(spark, ("O", JANUARY, 100, 2**31 - 1)), make_receipts_df(spark)
    )
    assert tuples(aging_df, "aging_bucket") == [("Current",)]


@pytest.mark.parametrize(
    "all_months, cumulative",
    [
        (False, {JANUARY: -20, MARCH: 10}),
        (True, {JANUARY: -20, FEBRUARY: 30, MARCH: 60}),
    ],
)
def test_cash_flow_optionally_includes_months_without_sales(
    spark, all_months, cumulative
):
    ledger_df = cash_flow.monthly_ledger(
        make_sales_df(spark, ("A", JANUARY, 100, 0), ("B", MARCH, None, 0)),
        make_receipts_df(spark, ("A", FEBRUARY, 50), ("A", MARCH, 30)),
        make_expenses_df(spark, (JANUARY, 20), (None, 999)),
    )
    cash_flow_df = cash_flow.cash_flow(ledger_df, all_months=all_months)
    assert by_key(cash_flow_df, "month", "cumulative_operating_cash_flow") == cumulative


def test_revenue_change_skips_missing_months_and_has_null_pct_after_zero_revenue(spark):
    changes_df = sales.monthly_revenue_changes(
        make_sales_df(
            spark, ("A", JANUARY, 0, 0), ("B", MARCH, 300, 0), ("C", APRIL, 100, 0)
        )
    )
    assert tuples(
        changes_df.orderBy("sales_month"), "revenue_change", "revenue_change_pct"
    ) == [
        (None, None),
        (300, None),
        (-200, Decimal("-0.6667")),
    ]


def test_receipt_is_not_double_counted_for_multi_line_order(spark):
    orders_df = make_sales_df(
        spark, ("O", JANUARY, 100, 0), ("O", JANUARY, 100, 0), ("O", FEBRUARY, 80, 0)
    )
    summary_df = cash_flow.management_summary(
        orders_df, make_receipts_df(spark, ("O", None, 150)), make_expenses_df(spark)
    )
    assert sorted(
        tuples(summary_df, "month", "gross_margin_pct", "sales_not_collected")
    ) == [
        (JANUARY, 40, 50),
        (FEBRUARY, 25, 80),
    ]


def test_scenarios_apply_collection_delay_and_expense_factor(spark):
    scenarios_df = cash_flow.scenarios(
        make_receipts_df(spark, ("O", JANUARY, 30)),
        make_expenses_df(spark, (JANUARY, 20)),
        60,
        Decimal(2),
    )
    assert_same_rows(
        scenarios_df.filter("under_pressure").select("scenario", "month"),
        [(name, JANUARY) for name in ("slow_collections", "higher_expenses", "both")],
    )
    worst_case_df = scenarios_df.filter("scenario = 'both'")
    assert by_key(worst_case_df, "month", "cumulative_operating_cash_flow") == {
        JANUARY: -40,
        MARCH: -10,
    }


def test_regional_views_support_parameterized_ad_hoc_sql(spark, small_dir):
    query = "SELECT sum(revenue) * :factor - (SELECT sum(revenue) FROM sales_lines) AS gap FROM region_month"
    assert tuples(queries.sql_over_views(spark, small_dir, query, Decimal(1))) == [
        (0.0,)
    ]

"""Tests for the action tracker, cost-to-serve allocation and capacity planning."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyworks.finance.service_costs import cost_to_serve
from tallyworks.models import queries as models
from tallyworks.models.capacity import StaffingPolicy, plan_capacity
from tallyworks.plans import action_reviews
from tallyworks.plans.action_reviews import ACTIONS_TABLE, Assignment, run_review
from tallyworks.plans.queries import action_tracker
from tallyworks.sources.errors import RequestError
from tallyworks.sources.store import TableStore
from tallyworks.sources.tables import open_tables
from tests.support import (
    JOB_FAILURE,
    assert_same_rows,
    data_folder,
    day,
    make_df,
    sql_rows,
    tuples,
)


def test_actions_open_close_and_reopen_across_reviews(
    spark, empty_dir, tmp_path, monkeypatch
):
    tables = open_tables(spark, empty_dir)
    output_dir = str(tmp_path)
    schema = "action string, sku string, location string, priority_rank bigint, expected_impact decimal(30,2)"

    def run_review_on_day(offset, skus, transform=lambda df: df):
        actions_df = make_df(
            spark, schema, [("replenish", sku, "", offset, offset) for sku in skus]
        )
        monkeypatch.setattr(
            action_reviews, "raised_actions", lambda analysis: transform(actions_df)
        )
        return run_review(
            tables, output_dir, day(offset), {"replenish": Assignment("Buyer", 3)}
        )

    run_review_on_day(10, "ABC")
    run_review_on_day(20, "A")
    with pytest.raises(JOB_FAILURE):
        run_review_on_day(
            30, "ABD", lambda df: df.filter("assert_true(sku = 'A') IS NULL")
        )
    assert (
        TableStore(spark, output_dir)[ACTIONS_TABLE].filter("status = 'open'").count()
        == 1
    )

    expected = [
        ("A", day(10), day(30), 30, 30, "open", "Buyer", day(13)),
        ("B", day(10), day(30), 30, 30, "reopened", "Buyer", day(33)),
        ("C", day(10), day(10), 10, 10, "closed", "Buyer", day(13)),
        ("D", day(30), day(30), 30, 30, "new", "Buyer", day(33)),
    ]
    for _ in range(2):
        assert_same_rows(
            run_review_on_day(30, "ABD").drop("action", "location"), expected
        )
    with pytest.raises(RequestError, match="later than"):
        run_review_on_day(20, "A")


def test_action_tracker_is_idempotent_on_sample_data(spark, small_dir, tmp_path):
    first, second = (
        tuples(action_tracker(spark, small_dir, [7], output_dir=str(tmp_path)))
        for _ in range(2)
    )
    assert_same_rows(first, second)
    assert first and TableStore(spark, tmp_path).version == 2


def test_costs_are_allocated_by_units_and_lines_or_left_unallocated(spark):
    base_line = {
        "order_date": day(3),
        "region": "N",
        "channel": "web",
        "unit_price": 10,
        "unit_cost": 4,
    }
    sales = [
        base_line | {"order_id": "1", "product": "a", "units": 3},
        base_line | {"order_id": "2", "product": "b", "units": -1},
        base_line | {"order_id": "3", "product": "c", "units": 0, "region": "S"},
    ]
    expenses = [
        (9, "Haulage", "N", 8),
        (9, "Wages", "N", 6),
        (9, "Wages", "N", -2),
        (9, "wages", "N", 99),
    ]
    expenses += [
        (9, "Haulage", "S", 5),
        (9, "Wages", "S", 7),
        (40, "Wages", "N", 11),
        (9, "Haulage", None, 13),
    ]
    expenses_df = make_df(
        spark,
        "operating_expenses",
        [("E", day(offset), *rest) for offset, *rest in expenses],
    )
    order_customers_df = make_df(
        spark, "order_id string, customer_id bigint", [("1", 5), ("1", 7)]
    )
    costs_df = cost_to_serve(
        make_df(spark, "sales_orders", sales), expenses_df, order_customers_df
    )
    assert_same_rows(
        costs_df.filter("dimension IN ('customer', 'unallocated')").drop("dimension"),
        [
            ("7", 1, 30, 18, 6.0, 2.0, 10.0, 800 / 30),
            ("<NA>", 2, -10, -6, 2.0, 9.0, -17.0, None),
            ("<NA>", 0, 0, 0, 18.0, 11.0, -29.0, None),
        ],
    )


def test_capacity_plan_outperforms_mean_and_covers_demand_without_overstaffing(spark):
    plan = models.capacity_plan(spark, data_folder("sf0.1")).collect()
    start_date = min(row.plan_date for row in plan)
    history = sql_rows(
        "SELECT coalesce(zone, '<NA>'), coalesce(shift, '<NA>'), transaction_date FROM stock_transactions"
        f" WHERE transaction_date < DATE '{start_date}'",
        data_folder("sf0.1"),
    )
    totals = Counter(row[:2] for row in history)
    num_days = (start_date - min(row[2] for row in history)).days
    assert Counter((row.zone, row.shift) for row in plan) == dict.fromkeys(totals, 28)

    naive_error = sum(
        (row.actual_lines - totals[row.zone, row.shift] / num_days) ** 2 for row in plan
    )
    assert (
        sum((row.actual_lines - row.forecast_lines) ** 2 for row in plan)
        <= naive_error / 2
    )
    assert sum(row.planned_lines >= row.actual_lines for row in plan) >= 0.9 * len(plan)
    assert sum(row.planned_lines for row in plan) <= 1.4 * sum(
        row.actual_lines for row in plan
    )
    assert all(
        row.associates == math.ceil(row.planned_lines / 20 / (8 * 1.1 * 0.92))
        for row in plan
    )


def test_future_plan_learns_weekly_seasonality_and_variance_without_leakage(spark):
    rng = np.random.default_rng(1)
    counts = [
        (day(n), "swinging", int(rng.poisson(1000 * rng.uniform(0.7, 1.3))))
        for n in range(140)
    ]
    counts += [(day(n), "weekdays", 1000) for n in range(140) if day(n).weekday() < 5]
    movements_df = make_df(
        spark, "transaction_date date, zone string, n int", counts
    ).selectExpr("*", "CAST(NULL AS STRING) AS shift", "explode(sequence(1, n))")
    policy = StaffingPolicy(service_level=0.9, lines_per_hour=50)
    future_plan_df = plan_capacity(
        movements_df.filter(movements_df.transaction_date < day(112)),
        policy,
        ahead=True,
    )
    assert_same_rows(
        future_plan_df.drop("actual_lines"),
        plan_capacity(movements_df, policy).drop("actual_lines"),
    )
    for row in future_plan_df.collect():
        assert (
            row.actual_lines is None
            and row.shift == "<NA>"
            and row.labor_hours == row.planned_lines / 50
        )
        if row.zone == "weekdays" and row.plan_date.weekday() >= 5:
            assert row.forecast_lines < 30
        else:
            assert (
                850 < row.forecast_lines < 1150
                and row.planned_lines > row.forecast_lines + 100
            )
    assert plan_capacity(movements_df.limit(0)).collect() == []

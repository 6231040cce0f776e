"""Tests for model quality on holdout data and model behavior on degenerate training data."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyworks.functions.duckdb_sql import number
from tallyworks.models import demand, disease, queries, regression
from tallyworks.models.collections_risk import predict_collection_risk
from tallyworks.sources.tables import open_tables
from tests.support import assert_same_rows, by_key, make_df, sql_rows, tuples

HELD_OUT_WEEKS = """
WITH aged AS (
    SELECT sku, ordered_qty, max(order_date) OVER () AS last_day, (last_day - order_date) // 7 AS week
    FROM demand_orders WHERE sku IS NOT NULL AND order_date IS NOT NULL AND ordered_qty IS NOT NULL)
SELECT sku, last_day - (7 * target + 6), sum(IF(week = target, ordered_qty, 0))::BIGINT,
       sum(IF(week = 4, ordered_qty, 0))::BIGINT
FROM (SELECT *, unnest([0, 1, 2, 3]) AS target FROM aged) GROUP BY sku, last_day, target HAVING max(week) >= 4
"""

NEW_ORDERS = """
WITH totals AS (
    SELECT order_id, min(order_date) AS placed, coalesce(max(payment_terms_days), 0) AS terms,
           sum(units * unit_price) AS value
    FROM sales_orders GROUP BY order_id)
SELECT order_id, value::DOUBLE,
       value > (SELECT coalesce(sum(cash_received), 0) FROM cash_receipts
                WHERE order_id = totals.order_id AND receipt_date <= placed + terms + 30)
FROM totals WHERE value > 0 AND placed >= DATE '2025-01-01'
"""


def area_under_curve(rows):
    positives, negatives = (
        np.array([score for outcome, score in rows if outcome == label])
        for label in (1, 0)
    )
    return float(np.mean(np.sign(positives[:, None] - negatives) + 1) / 2)


def calibration_gap(rows):
    return abs(np.mean([score - outcome for outcome, score in rows]))


@pytest.mark.parametrize("folder", ["small_dir", "messy_dir", "empty_dir"])
def test_forecast_actuals_and_naive_baseline_match_reference_sql(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = tuples(queries.weekly_demand_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], sql_rows(HELD_OUT_WEEKS, data_dir))
    assert all(0 <= row[4] < float("inf") for row in rows)


def test_forecast_outperforms_naive_and_zero_baselines(spark, medium_dir):
    forecast_df = queries.weekly_demand_forecast(spark, medium_dir)
    actual, naive, forecast = np.array(
        tuples(forecast_df, "actual_qty", "naive_qty", "forecast_qty")
    ).T
    squared_error = ((forecast - actual) ** 2).sum()
    assert (
        squared_error <= 0.8 * ((naive - actual) ** 2).sum()
        and squared_error < (actual**2).sum()
    )


def test_holdout_demand_does_not_leak_into_forecast(spark, small_dir):
    orders_df = open_tables(spark, small_dir)["demand_orders"]
    baseline_df = demand.backtest(orders_df)
    is_holdout = col("order_date") >= baseline_df.agg(F.min("week_start")).first()[0]
    inflated_df = orders_df.withColumn(
        "ordered_qty", col("ordered_qty") * when(is_holdout, 50).otherwise(1)
    )
    assert_same_rows(
        demand.backtest(inflated_df).drop("actual_qty"), baseline_df.drop("actual_qty")
    )


def test_collection_risk_meets_auc_and_calibration_thresholds(spark, medium_dir):
    rows = tuples(queries.collection_risk_model(spark, medium_dir))
    assert_same_rows([row[:3] for row in rows], sql_rows(NEW_ORDERS, medium_dir))
    labeled_scores = [row[2:] for row in rows]
    assert (
        area_under_curve(labeled_scores) >= 0.70
        and calibration_gap(labeled_scores) <= 0.06
    )


def test_collection_risk_scores_messy_orders(spark, messy_dir):
    rows = tuples(queries.collection_risk_model(spark, messy_dir))
    assert_same_rows([row[:3] for row in rows], sql_rows(NEW_ORDERS, messy_dir))
    assert all(0 <= row[3] <= 1 for row in rows)


def test_collection_risk_defaults_to_half_without_training_data(spark, small_dir):
    tables = open_tables(spark, small_dir)
    risk_df = predict_collection_risk(
        tables["sales_orders"], tables["cash_receipts"], today=date(1990, 1, 1)
    )
    assert set(tuples(risk_df, "risk")) == {(0.5,)}


def test_disease_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    predictions = tuples(queries.disease_outcome_model(spark, medium_dir))
    holdout_ids = sql_rows(
        "SELECT record_id FROM patient_records WHERE record_id % 5 = 0", medium_dir
    )
    assert_same_rows([row[:1] for row in predictions], holdout_ids)
    labeled_scores = [row[1:] for row in predictions if row[1] is not None]
    assert (
        area_under_curve(labeled_scores) >= 0.85
        and calibration_gap(labeled_scores) <= 0.05
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, messy_dir):
    records_df = open_tables(spark, messy_dir)["patient_records"]
    relabeled_df = records_df.withColumn(
        "target", expr("IF(record_id % 5 = 0, '1', target)")
    )
    predictions = map(disease.held_out_predictions, (records_df, relabeled_df))
    baseline, actual = (by_key(df, "record_id", "probability") for df in predictions)
    assert actual == pytest.approx(baseline) and all(
        0 < probability < 1 for probability in baseline.values()
    )


def test_grouped_ols_matches_numpy_and_is_null_for_small_or_singular_groups(spark):
    rng = random.Random(5)
    points = [(1e6 + rng.random(), rng.random(), rng.random()) for _ in range(30)]
    groups = {
        "fine": [*points, (None, 1.0, 1.0)],
        "few": points[1:],
        "constant": [(0.1, y, z) for _, y, z in points],
        "collinear": [(y * 0.3 + 0.1, y, z) for _, y, z in points],
        "flat": [(x, y, 0.7) for x, y, _ in points],
    }
    df = make_df(
        spark,
        "g string, x double, y double, z double",
        [(g, *row) for g in groups for row in groups[g]],
    )
    fits = {
        row[0]: row[1:]
        for row in tuples(
            regression.fit_grouped_ols(df.repartition(4), "g", "z", "x", "y")
        )
    }
    x, y, z = np.array(points).T
    (intercept, *slopes), (residual,), *_ = np.linalg.lstsq(
        np.c_[np.ones(30), x - 1e6, y], z
    )
    assert fits["fine"] == pytest.approx(
        (30, intercept - 1e6 * slopes[0], *slopes, 1 - residual / (30 * z.var()))
    )
    assert fits["flat"] == pytest.approx((30, 0.7, 0, 0, None))
    assert {fits[name][1:] for name in ("few", "constant", "collinear")} == {
        (None,) * 4
    }


def test_car_prices_are_fitted_per_vehicle_type(spark, medium_dir):
    numeric_exprs = ", ".join(
        map(number, ("horsepower", "fuel_efficiency", "price_in_thousands"))
    )
    parsed_rows = sql_rows(
        f"SELECT vehicle_type, {numeric_exprs} FROM car_models", medium_dir
    )
    listings = [row for row in parsed_rows if None not in row]
    fits = tuples(queries.car_price_regression(spark, medium_dir))
    assert {fit[0] for fit in fits} == {row[0] for row in listings}
    for vehicle_type, row_count, *coefficients, _ in fits:
        x, y, z = np.array([row[1:] for row in listings if row[0] == vehicle_type]).T
        expected = (
            np.linalg.lstsq(np.c_[np.ones(len(z)), x, y], z)[0].tolist()
            if len(z) >= 30
            else [None] * 3
        )
        assert row_count == len(z) and coefficients == pytest.approx(expected)

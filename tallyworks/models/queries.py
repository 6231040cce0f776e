"""Entry points that train and apply each model on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.numbers import decimals_to_doubles
from tallyworks.models import collections_risk, demand, disease, regression
from tallyworks.models.capacity import StaffingPolicy, plan_capacity
from tallyworks.operators.cleaning import cast_to_numeric
from tallyworks.sources.tables import open_tables


def weekly_demand_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 4
) -> DataFrame:
    """Return each SKU's out-of-sample forecast and actual demand for the last ``horizon`` weeks."""
    return demand.backtest(open_tables(spark, data_dir)["demand_orders"], horizon)


def capacity_plan(
    spark: SparkSession,
    data_dir: str,
    ahead: bool = False,
    service_level: float = StaffingPolicy.service_level,
    lines_per_hour: float = StaffingPolicy.lines_per_hour,
    shift_hours: float = StaffingPolicy.shift_hours,
    overtime_limit: float = StaffingPolicy.overtime_limit,
    attendance: float = StaffingPolicy.attendance,
) -> DataFrame:
    """Plan workload and staff per day, zone and shift: backtest the last four weeks, or the next four if ``ahead``."""
    policy = StaffingPolicy(
        service_level, lines_per_hour, shift_hours, overtime_limit, attendance
    )
    return plan_capacity(
        open_tables(spark, data_dir)["stock_transactions"], policy, ahead=ahead
    )


def collection_risk_model(
    spark: SparkSession, data_dir: str, today: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict each new order's probability of late payment, to prioritize collection calls."""
    tables = open_tables(spark, data_dir)
    return decimals_to_doubles(
        collections_risk.predict_collection_risk(
            tables["sales_orders"], tables["cash_receipts"], today
        )
    )


def disease_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted disease probability and recorded outcome for each held-out examination."""
    return disease.held_out_predictions(open_tables(spark, data_dir)["patient_records"])


def car_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on horsepower and fuel efficiency for each vehicle type."""
    numeric_cols = ("price_in_thousands", "horsepower", "fuel_efficiency")
    listings = cast_to_numeric(
        open_tables(spark, data_dir)["car_models"], *numeric_cols
    )
    return regression.fit_grouped_ols(listings, "vehicle_type", *numeric_cols)

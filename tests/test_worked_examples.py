"""Test each report against hand-calculated results for a small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pytest

from tallyworks.explore import queries as explore
from tallyworks.explore.charts import ScatterChart
from tallyworks.finance import queries as finance
from tallyworks.inventory import queries as inventory
from tallyworks.quality import queries as quality
from tests.messy_tables import CAR_SCHEMA, ENTRY_SCHEMA, PATIENT_SCHEMA
from tests.support import assert_same_rows, day, tuples, write_parquet

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
SCHEMAS = {
    "athlete_entries": ENTRY_SCHEMA,
    "car_models": CAR_SCHEMA,
    "patient_records": PATIENT_SCHEMA,
}

# The snapshots span the 14 days from day 0, a Wednesday, to day 13.
INPUT_TABLES = {
    "product_master": [
        ("A", "Bolt", "Parts", "Acme", 1, 7, 10, 2, 0, "Y"),
        ("A", "Bolt", None, "Zeta", 2, None, 4, 2, 0, "Y"),
        ("B", "Drum", "Parts", "Acme", 50, 14, 0, 0, 0, "Y"),
        ("C", "Rope", None, None, 4, 1, 0, 5, 0, "Y"),
    ],
    "inventory_snapshot": [
        (day(0), "A", "L1", "Cold", 5, 0, 1),
        (day(3), "A", "L1", "Cold", 2, -1, 1),
        (day(9), "A", "L1", "Cold", 6, 4, 1),
        (day(13), "A", "L2", None, 0, 0, 2),
        (day(0), "B", "L1", "Cold", 20, 20, 5),
        (day(13), "B", "L1", "Cold", 11, 10, 5),
        (day(13), "B", "L1", "Cold", 11, 10, 5),
        (day(13), "C", "L2", "Dry", 100, 100, 4),
        (day(5), "C", "L2", "Dry", 100, None, 4),
        (day(5), "X", "L2", "Dry", 9, 1, 1),
    ],
    "stock_transactions": [
        ("M1", day(0), "A", "L1", "Cold", "RECEIPT", 99, "Early", None),
        ("M2", day(3), "A", "L1", "Cold", "PICK", 3, "Early", None),
        ("M3", day(8), "A", "L1", "Cold", "ADJUSTMENT", -3, "Early", None),
        ("M4", day(13), "B", "L1", "Cold", "ADJUSTMENT", 3, "Late", None),
        ("M4", day(13), "B", "L1", "Cold", "ADJUSTMENT", 4, "Late", None),
        ("M5", day(13), "B", "L1", "Cold", "ADJUSTMENT", 2, "Late", None),
        ("M6", day(14), "B", "L1", "Cold", "PICK", 1, "Late", None),
        ("M7", day(2), "X", "L2", None, "ADJUSTMENT", 1, None, None),
        ("M8", day(1), "C", "L9", None, "PICK", None, None, None),
    ],
    "demand_orders": [
        ("O1", day(6), "A", 7, 9, day(7), day(7), "Trade"),
        ("O2", day(7), "A", 21, 0, day(8), None, "Trade"),
        ("O3", day(8), "B", 7, 5, None, day(9), None),
        ("O4", day(9), "C", 2, 2, day(9), day(20), "Trade"),
        ("O5", None, "C", None, 1, day(9), None, "Trade"),
    ],
    "cycle_counts": [
        ("C1", day(4), "A", "L1", "Cold", "Y", "y", "Y", -3, "Red"),
        ("C2", day(5), "A", "L1", "Cold", "Y", "Y", "N", None, "Red"),
        ("C3", day(6), "B", "L1", "Cold", "N", "Y", "Y", -3, "Red"),
        ("C4", day(11), "A", "L1", "Cold", "Y", "Y", "N", 1, "Red"),
        ("C5", day(30), "C", "L2", "Cold", "Y", "Y ", "Y", 8, "Red"),
    ],
    "sales_orders": [
        ("S1", JANUARY, "North", "Web", "p", 2, 10, 4, 0),
        ("S1", JANUARY, "North", "Web", "p", 2, 10, 4, 0),
        ("S2", FEBRUARY, "East", "Shop", "p", 4, 10, None, 0),
        ("S3", None, None, "Web", "p", -1, 10, 7, 0),
        ("S4", FEBRUARY, "West", None, "p", None, 10, 1, 0),
    ],
    "operating_expenses": [
        ("E1", day(3), "Rent", "r", 30),
        ("E1", day(4), "Rent", "r", -10),
        ("E2", day(5), None, "r", 20),
        ("E3", day(5), "Fuel", "r", 60),
        ("E4", day(40), "Fuel", "r", None),
        ("E5", None, "Fuel", "r", 7),
    ],
    "athlete_entries": [
        (
            1,
            "Al",
            "M",
            "20",
            180.0,
            70.0,
            "Reds",
            "AAA",
            1990,
            "Summer",
            "Judo",
            "Open",
            "Gold",
        ),
        (
            1,
            "Al",
            "M",
            "20",
            180.0,
            70.0,
            "Reds",
            "AAA",
            1990,
            "Summer",
            "Judo",
            "Open",
            "Gold",
        ),
        (
            2,
            "Bo",
            "F",
            " 25",
            float("nan"),
            60.0,
            "<NA>",
            "AAA",
            2010,
            None,
            "Golf",
            "Open",
            None,
        ),
        (
            3,
            "al",
            None,
            "30.0",
            150.0,
            None,
            None,
            "BBB",
            None,
            "Winter",
            "",
            "Open",
            None,
        ),
    ],
    "car_models": [
        ("Velmora Motors", "One", "1.5", "Car", "20", "n/a", " 30 "),
        ("VM", "One", "2.5e0", "Car", "1", "1", "1"),
        ("Quarnex", "Q", "2", "Car", "1,000", "90", "NaN"),
        ("Quarnex", "Q", "2", "Car", "1,000", "90", "NaN"),
        ("Quarnex", None, "1", "Car", None, None, None),
        ("Brindlecar", "B", "12d", "Car", "1", "1", "1"),
        (None, "Z", "99", "Car", "1", "1", "1"),
    ],
    "patient_records": [
        {
            "record_id": 1,
            "sex": "1.0",
            "cp": "0",
            "chol": "200",
            "thalach": "?",
            "ca": "2",
            "thal": "7",
            "fbs": "1",
        },
        {
            "record_id": 2,
            "sex": " 0",
            "cp": "0.0",
            "chol": "100",
            "trestbps": "120",
            "ca": "0.5",
            "thal": "0",
        },
        {"record_id": 3, "sex": "0", "cp": "n/a", "chol": "50"},
        {"record_id": 4, "sex": "2", "cp": "3", "chol": "1e1"},
    ],
}

EXPECTED_KPIS = {
    "inventory_accuracy_pct": 91.84,
    "adjustment_value": 20.0,
    "cycle_count_completion_pct": 75.0,
    "recount_rate_pct": 33.33,
    "on_time_shipment_rate_pct": 25.0,
    "inventory_value": 908.0,
    "materiality_p75_inventory_value": 450.0,
    "materiality_p75_adjustment_exposure": 10.0,
    "replenishment_critical_high_rate_pct": 33.33,
    "count_priority_critical_high_rate_pct": 50.0,
    **dict.fromkeys(
        ["historical_stockout_observation_rate_pct", "historical_exposure_statement"],
        50.0,
    ),
    **dict.fromkeys(["replenishment_sku_count", "replenishment_decision_grain"], 3.0),
    **dict.fromkeys(
        ["count_priority_sku_location_count", "cycle_count_decision_grain"], 4.0
    ),
    **dict.fromkeys(
        ["replenishment_high_count", "current_replenishment_queue_statement"], 1.0
    ),
    **dict.fromkeys(["replenishment_watch_count", "replenishment_routine_count"], 1.0),
    **dict.fromkeys(
        ["count_priority_high_count", "biweekly_count_priority_statement"], 2.0
    ),
    **dict.fromkeys(
        ["count_priority_routine_count", "quarterly_count_priority_statement"], 2.0
    ),
    **dict.fromkeys(
        ["count_priority_critical_count", "weekly_count_priority_statement"], 0.0
    ),
    **dict.fromkeys(
        ["count_priority_watch_count", "monthly_count_priority_statement"], 0.0
    ),
    "replenishment_critical_count": 0.0,
}

# Each example is (report function, columns to compare or "" for all, expected rows).
EXAMPLES = {
    "stockout_episodes": (
        inventory.stockout_episodes,
        "",
        [
            ("A", "L1", day(0), day(3), 2, day(9), 9),
            ("A", "L2", day(13), day(13), 1, None, None),
        ],
    ),
    "book_stock_reconciliation": (
        quality.book_stock_reconciliation,
        "",
        [("A", "L1", day(3), day(9), 4, 0, 3, 4)],
    ),
    "inventory_turnover": (
        inventory.inventory_turnover,
        "",
        [
            ("A", "Parts", 18.0, 1.0, 18.0),
            ("B", "Parts", 250.0, 200 / 3, 3.75),
            ("C", None, 0.0, 400.0, 0.0),
        ],
    ),
    "slow_moving_stock": (
        inventory.slow_moving_stock,
        "",
        [
            ("B", "obsolete", 10, 500.0, 20.0, None),
            ("C", "overstocked", 100, 400.0, 700.0, day(1)),
        ],
    ),
    "variance_by_category_and_zone": (
        inventory.variance_by_category_and_zone,
        "",
        [
            ("category_zone", "Parts", "Cold", 6, 5, 20.0, 100 * 34 / 46),
            ("category_zone", "Parts", "<NA>", 1, 0, 0.0, 100.0),
            ("category_zone", "<NA>", "Dry", 1, 0, 0.0, 100.0),
            ("category", "Parts", "ALL", 7, 5, 20.0, 100 * 35 / 47),
            ("category", "<NA>", "ALL", 1, 0, 0.0, 100.0),
            ("zone", "ALL", "Cold", 6, 5, 20.0, 100 * 34 / 46),
            ("zone", "ALL", "<NA>", 1, 0, 0.0, 100.0),
            ("zone", "ALL", "Dry", 1, 0, 0.0, 100.0),
            ("total", "ALL", "ALL", 8, 5, 20.0, 100 * 135 / 147),
        ],
    ),
    "value_risk_segments": (
        inventory.value_risk_segments,
        "",
        [
            ("high", "high", 1, 500.0, 10.0),
            ("high", "low", 0, 0.0, 0.0),
            ("low", "high", 1, 8.0, 10.0),
            ("low", "low", 1, 400.0, 0.0),
        ],
    ),
    "exposure_pareto": (
        inventory.exposure_pareto,
        "",
        [
            (1, "A", 10.0, 50.0, True),
            (2, "B", 10.0, 100.0, False),
            (3, "C", 0.0, 100.0, False),
        ],
    ),
    "supplier_service_scorecard": (
        inventory.supplier_service_scorecard,
        "",
        [
            ("Zeta", 2, 50.0, 25.0, 100.0),
            ("Acme", 1, 100.0, 500 / 7, 0.0),
            ("<NA>", 1, 0.0, 100.0, 0.0),
        ],
    ),
    "adjustments_by_shift": (
        inventory.adjustments_by_shift,
        "",
        [
            ("Early", "Cold", 3, 1, 100 / 3, 3, 6.0),
            ("Late", "Cold", 4, 3, 75.0, 9, 450.0),
            ("<NA>", "<NA>", 2, 1, 50.0, 1, 0.0),
        ],
    ),
    "historical_stockout_rate": (
        inventory.historical_stockout_rate,
        "",
        [(8, 4, 50.0)],
    ),
    "operating_rates": (
        inventory.operating_rates,
        "",
        [(91.84, 20.0, 75.0, 33.33, 25.0)],
    ),
    "kpi_summary": (
        inventory.kpi_summary,
        "metric_name metric_value",
        list(EXPECTED_KPIS.items()),
    ),
    "tier_distribution": (
        inventory.tier_distribution,
        "breakdown sort_order records share_pct",
        [
            *(
                ("replenishment_tier", order, count, 100 * count / 3)
                for order, count in enumerate([0, 1, 1, 1], 1)
            ),
            *(
                ("control_tier", order, count, 25.0 * count)
                for order, count in enumerate([0, 2, 0, 2], 1)
            ),
            *(
                ("count_frequency", order, count, 25.0 * count)
                for order, count in enumerate([0, 2, 0, 2], 1)
            ),
        ],
    ),
    "cycle_count_queue": (
        inventory.cycle_count_queue,
        "priority_rank sku location control_tier priority_score",
        [
            (1, "A", "L1", "High", round(45 + 25 + 40 / 3 + 10 * 3 / 4, 2)),
            (2, "B", "L1", "High", 45 + 25 + 10.0),
            (3, "A", "L2", "Routine", 0.0),
            (4, "C", "L2", "Routine", 0.0),
        ],
    ),
    "cycle_count_schedule": (
        partial(inventory.cycle_count_schedule, plan_days=8, intervals=(1, 7, 1, 4)),
        "",
        [
            ("A", "L1", day(18), "Cold", "Biweekly", day(11), False, 1),
            *(
                ("B", "L1", day(offset), "Cold", "Biweekly", day(6), True, 1)
                for offset in (14, 21)
            ),
            *(
                ("A", "L2", day(offset), "Dry", "Quarterly", None, True, 1)
                for offset in (14, 18)
            ),
            *(
                ("C", "L2", day(offset), "Dry", "Quarterly", None, True, 2)
                for offset in (14, 18)
            ),
        ],
    ),
    "cycle_count_performance": (
        lambda spark, folder: inventory.cycle_count_performance(spark, folder).filter(
            "dimension = 'total'"
        ),
        "",
        [
            ("total", "ALL", day(-2), 1, 1, 1, 1, -3, 3, 100.0, 100.0, 100.0),
            ("total", "ALL", day(5), 2, 2, 0, 1, 1, 1, 100.0, 0.0, 66.67),
            ("total", "ALL", day(26), 1, 0, 0, 0, 0, 0, 0.0, 0.0, 50.0),
        ],
    ),
    "adjustment_approval_review": (
        inventory.adjustment_approval_review,
        "transaction_id adjustment_value last_count_date verdict",
        [
            ("M4", 150.0, day(6), "confirmed"),
            ("M4", 200.0, day(6), "quantity_differs"),
            ("M7", None, None, "no_count"),
        ],
    ),
    "demand_trend_risk": (
        partial(inventory.demand_trend_risk, recent_days=7),
        "sku replenishment_tier days_of_supply weekly_trend recent_daily_demand recent_days_of_supply emerging_risk",
        [
            ("A", "High", 2.0, 14.0, 3.0, 4 / 3, False),
            ("B", "Watch", 20.0, 7.0, 1.0, 10.0, True),
            ("C", "Routine", 700.0, 2.0, 2 / 7, 350.0, False),
        ],
    ),
    "reorder_policy_review": (
        inventory.reorder_policy_review,
        "sku demand_mean demand_stddev recommended_safety_stock recommended_reorder_point capital_change",
        [
            ("A", 2.0, 31**0.5, 25, 39, 46.0),
            ("B", 0.5, 3.25**0.5, 12, 19, 600.0),
            ("C", 1 / 7, 13**0.5 / 7, 1, 2, -16.0),
        ],
    ),
    "daily_order_backlog": (
        inventory.daily_order_backlog,
        "",
        [
            (day(6), "Trade", 1, 1, 7, 0, 0),
            (day(7), "Trade", 1, 1, 21, 0, 0),
            (day(8), "Trade", 0, 1, 21, 1, 1),
            (day(9), "Trade", 1, 2, 23, 2, 2),
            (day(8), "<NA>", 1, 1, 7, 0, 0),
            *((day(offset), "<NA>", 0, 0, 0, 0, None) for offset in (6, 7, 9)),
        ],
    ),
    "dq_duplicate_keys": (
        quality.dq_duplicate_keys,
        "source key_value row_count version_count conflicting",
        [
            ("product_master", "A", 2, 2, True),
            ("inventory_snapshot", "2025-01-14", 2, 1, False),
            ("stock_transactions", "M4", 2, 2, True),
        ],
    ),
    "expense_category_share": (
        finance.expense_category_share,
        "",
        [
            (JANUARY, "Fuel", 1, 60.0, 60.0, 1),
            (JANUARY, "Rent", 2, 20.0, 20.0, 2),
            (JANUARY, None, 1, 20.0, 20.0, 3),
            (FEBRUARY, "Fuel", 1, 0.0, None, 1),
        ],
    ),
    "revenue_breakdown": (
        finance.revenue_breakdown,
        "",
        [
            ("month", "2025-01-01", 40.0, 24.0, 60.0, 1),
            ("month", "2025-02-01", 40.0, None, None, 2),
            ("month", None, -10.0, -3.0, 30.0, 3),
            ("region", "East", 40.0, None, None, 1),
            ("region", "North", 40.0, 24.0, 60.0, 2),
            ("region", None, -10.0, -3.0, 30.0, 3),
            ("region", "West", None, None, None, 4),
            ("channel", "Shop", 40.0, None, None, 1),
            ("channel", "Web", 30.0, 21.0, 70.0, 2),
            ("channel", None, None, None, None, 3),
        ],
    ),
    "revenue_by_region": (
        finance.revenue_by_region,
        "",
        [("East", 40.0), ("North", 40.0), (None, -10.0), ("West", None)],
    ),
    "revenue_by_channel": (
        finance.revenue_by_channel,
        "",
        [("Shop", 40.0), ("Web", 30.0), (None, None)],
    ),
    "car_dashboard_refresh": (
        explore.car_dashboard_refresh,
        "",
        [
            (1, "Quarnex Q", 4.0, 50.0),
            (2, "VM One", 4.0, 50.0),
            (3, "Brin B", 0.0, 0.0),
        ],
    ),
    "car_top_makers": (
        explore.car_top_makers,
        "",
        [
            (1, "Quarnex", 5.0),
            (2, "VM", 2.5),
            (3, "Velmora Motors", 1.5),
            (4, "Brindlecar", 0.0),
        ],
    ),
    "car_spec_points": (
        explore.car_spec_points,
        "",
        [
            ("Velmora Motors", "One", "VM One", 1.5, 20.0, None, 30.0),
            *[("Quarnex", "Q", "Quarnex Q", 2.0, None, 90.0, None)] * 2,
            ("Quarnex", None, None, 1.0, None, None, None),
        ],
    ),
    "top_values": (
        explore.top_values,
        "",
        [
            *(
                ("athlete_name", *row)
                for row in [("Al", 2, 1), ("Bo", 1, 2), ("al", 1, 3)]
            ),
            *(("team", *row) for row in [("<NA>", 2, 1), ("Reds", 2, 2)]),
            *(("medal", *row) for row in [("<NA>", 2, 1), ("Gold", 2, 2)]),
            ("event_name", "Open", 4, 1),
        ],
    ),
    "explorer_histograms": (
        partial(
            explore.explorer_histograms, columns=["age", "height", "sport"], bins=2
        ),
        "",
        [
            ("age", "1", "Summer", 20.0, 25.0, 2),
            ("age", "2", "<NA>", 25.0, 30.0, 1),
            ("age", "2", "Winter", 25.0, 30.0, 1),
            ("height", "1", "Winter", 150.0, 165.0, 1),
            ("height", "2", "Summer", 165.0, 180.0, 2),
            ("sport", "Judo", "Summer", None, None, 2),
            ("sport", "Golf", "<NA>", None, None, 1),
            ("sport", "", "Winter", None, None, 1),
        ],
    ),
    "explorer_scatter_points": (
        partial(
            explore.explorer_scatter_points,
            plots=[ScatterChart("sport", "height"), ("age", "weight", "medal")],
        ),
        "",
        [
            *[(1, None, "Judo", 180.0, "ALL"), (2, 20.0, None, 70.0, "Gold")] * 2,
            (1, None, "", 150.0, "ALL"),
            (2, 25.0, None, 60.0, "<NA>"),
        ],
    ),
    "slicer_options": (
        explore.slicer_options,
        "",
        [
            *(("sex", "", value, order, 2) for order, value in enumerate("FM", 1)),
            *(
                ("season", "", value, order, 2)
                for order, value in enumerate(["Summer", "Winter"], 1)
            ),
            ("year_min", "", "1990", 1, 1),
            ("year_max", "", "2010", 1, 1),
            *(
                option
                for order, (manufacturer, model) in enumerate(
                    [
                        ("Brindlecar", "B"),
                        ("Quarnex", "Q"),
                        ("VM", "One"),
                        ("Velmora Motors", "One"),
                    ],
                    1,
                )
                for option in [
                    ("manufacturer", "", manufacturer, order, 4),
                    ("model", manufacturer, model, 1, 1),
                ]
            ),
        ],
    ),
    "patient_slicer_options": (
        explore.patient_slicer_options,
        "",
        [
            *(("sex", "", code, order, 3) for order, code in enumerate("012", 1)),
            *(("cp", sex, code, 1, 1) for sex, code in ["00", "10", "23"]),
        ],
    ),
    "patient_group_means": (
        explore.patient_group_means,
        "",
        [("Typical Angina", 150.0, 120.0, None, 2), ("<NA>", 50.0, None, None, 0)],
    ),
    "patient_decoded_records": (
        explore.patient_decoded_records,
        "record_id chol thalach sex_label cp_label ca_label thal_label fbs_label",
        [
            (1, 200.0, None, "Male", "Typical Angina", "2", "7", "High (> 120 mg/dl)"),
            (2, 100.0, None, "Female", "Typical Angina", "<NA>", "Unknown", "<NA>"),
            (3, 50.0, None, "Female", "<NA>", "<NA>", "<NA>", "<NA>"),
            (4, 10.0, None, "2", "Asymptomatic", "<NA>", "<NA>", "<NA>"),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    for name, rows in INPUT_TABLES.items():
        write_parquet(path / f"{name}.parquet", SCHEMAS.get(name, name), rows)
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run the reports in a thread pool and yield futures for their rows, keyed by report name."""

    def collect_rows(report, columns, _):
        return tuples(report(spark, folder), *columns.split())

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(collect_rows, *example) for name, example in EXAMPLES.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][-1])


@pytest.mark.parametrize(
    "chart, error", [(("sport", "reach"), ValueError), (("age", "sport"), TypeError)]
)
def test_scatter_chart_rejects_missing_column_or_non_numeric_measure(
    spark, folder, chart, error
):
    with pytest.raises(error):
        explore.explorer_scatter_points(spark, folder, plots=[ScatterChart(*chart)])

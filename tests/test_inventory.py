"""Boundary tests for inventory business rules, using small datasets that can be verified by hand."""

import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyworks.inventory import (
    duckdb_sql,
    kpis,
    movements,
    positions,
    queries,
    replenishment,
    timelines,
)
from tallyworks.inventory.analysis import InventoryAnalysis
from tallyworks.inventory.policy import ReplenishmentPolicy
from tallyworks.sources.schemas import INVENTORY_SCHEMAS
from tests.support import (
    assert_same_rows,
    by_key,
    day,
    make_df,
    plan_of,
    sql_rows,
    tuples,
)


def sources(spark, **rows_by_table):
    return {
        name: make_df(spark, name, rows_by_table.get(name, []))
        for name in INVENTORY_SCHEMAS
    }


def snapshot(
    day_offset, sku, location, physical_qty, variance=0, unit_cost=1, zone="Z"
):
    return (
        day(day_offset),
        sku,
        location,
        zone,
        physical_qty + variance,
        physical_qty,
        unit_cost,
    )


def movement(day_offset, sku, location, movement_type, quantity=1, paper=None):
    return (
        "M",
        day(day_offset),
        sku,
        location,
        "Z",
        movement_type,
        quantity,
        "Early",
        paper,
    )


@pytest.fixture(scope="module")
def supply_sources(spark):
    """Build source tables where each SKU's days of supply equal its stock and the lead time is 20 days.

    Every SKU except "idle" has ten units ordered over ten days.
    """
    stock_reorder_safety_cost = {
        "gone": (0, 0, 0, 1),
        "quarter": (5, 0, 0, 2),
        "past_quarter": (6, 0, 0, 3),
        "dear": (10, 10, 10, 900),
        "cheap": (10, 10, 10, 4),
        "at_lead": (20, 20, 0, 5),
        "past_lead": (21, 21, 0, 6),
        "plenty": (22, 21, 0, 7),
        "idle": (50, 0, 0, 8),
    }
    skus = stock_reorder_safety_cost.items()
    return sources(
        spark,
        product_master=[
            (sku, sku, "c", "s", cost, 20, *levels, 0, "Y")
            for sku, (_, *levels, cost) in skus
        ],
        inventory_snapshot=[snapshot(9, sku, "B", stock) for sku, (stock, *_) in skus]
        + [
            snapshot(0, sku, "B", 9, variance=qty)
            for sku, qty in (("gone", 1), ("quarter", 2), ("at_lead", 8))
        ],
        demand_orders=[
            {"order_id": sku, "sku": sku, "ordered_qty": 10}
            for sku, _ in skus
            if sku != "idle"
        ],
    )


def test_replenishment_tiers_scores_and_ranks(supply_sources):
    analysis = InventoryAnalysis(supply_sources)
    queue_df = analysis.replenishment_queue.orderBy("priority_rank")
    assert tuples(queue_df, "sku", "replenishment_tier", "priority_score") == [
        ("at_lead", "High", Decimal("80.22")),
        ("dear", "Critical", Decimal("55.00")),
        ("quarter", "Critical", Decimal("46.27")),
        ("gone", "Critical", Decimal("40.63")),
        ("idle", "Critical", Decimal("35.89")),
        ("past_lead", "Watch", Decimal("35.28")),
        ("cheap", "High", Decimal("35.09")),
        ("past_quarter", "Watch", Decimal("35.04")),
        ("plenty", "Routine", Decimal("0.34")),
    ]
    assert sorted(
        by_key(analysis.stockout_report, "sku", "priority_rank").values()
    ) == [1, 2, 3, 4, 5, 7]


def test_idle_is_unknown_policy_treats_zero_demand_sku_as_routine(supply_sources):
    analysis = InventoryAnalysis(
        supply_sources, ReplenishmentPolicy(idle_is_unknown=True), skus_only=True
    )
    idle_df = analysis.sku_tiers.filter("sku = 'idle'")
    assert tuples(idle_df, "days_of_supply", "replenishment_tier") == [
        (None, "Routine")
    ]


def test_strict_queue_lists_skus_with_demand_by_urgency(supply_sources):
    urgent_df = replenishment.sort_by_urgency(
        InventoryAnalysis(supply_sources, skus_only=True).strict_replenishment_queue
    )
    assert [sku for (sku,) in tuples(urgent_df, "sku")] == [
        "gone",
        "quarter",
        "cheap",
        "dear",
        "at_lead",
    ]


def test_control_tiers_under_default_and_strict_thresholds(spark):
    variances_and_recounts = {
        ("critical", "shared"): ([1, -2], 3),
        ("two_recounts", "shared"): ([1, 2], 2),
        ("alone", "own"): ([1, 2], 3),
        ("worst", "B1"): ([50, 50], 0),
        ("three_quarters", "B2"): ([74, 1], 0),
        ("just_under", "B3"): ([73, 1], 1),
        ("off_now", "B4"): ([0, 1], 0),
        ("recounted", "B5"): ([0, 0], 1),
        ("healed", "B6"): ([1, 0], 0),
    }
    cases = variances_and_recounts.items()
    counts = [
        ("C", day(0), *pair, "Z", "Y", "Y", "Y", 0, "T")
        for pair, (_, recounts) in cases
        for _ in range(recounts)
    ]
    analysis = InventoryAnalysis(
        sources(
            spark,
            product_master=[{"sku": sku} for sku, _ in variances_and_recounts],
            inventory_snapshot=[
                snapshot(n, *pair, 9, variance)
                for pair, (variances, _) in cases
                for n, variance in enumerate(variances)
            ],
            cycle_counts=counts
            + [("C", day(0), *pair, "Z", "y", "N", "Y", 0, "T") for pair, _ in cases],
            stock_transactions=[
                movement(0, *pair, "PICK") for pair, _ in cases if pair[0] != "healed"
            ],
        )
    )
    tiers = by_key(analysis.pair_tiers, "sku", "control_tier")
    assert tiers == {
        "critical": "Critical",
        **dict.fromkeys(["two_recounts", "alone", "worst", "three_quarters"], "High"),
        **dict.fromkeys(["just_under", "off_now", "recounted"], "Watch"),
        "healed": "Routine",
    }
    del tiers["healed"]
    assert by_key(analysis.strict_count_queue, "sku", "control_tier") == tiers | {
        "just_under": "High"
    }


def test_latest_snapshot_is_selected_by_date_then_physical_qty_then_system_qty(spark):
    rows = [
        snapshot(day_offset, "S", "B", *stock)
        for day_offset, *stock in [(5, -3, 9), (5, -2, 1), (5, -2, 0), (4, 99, 0)]
    ]
    history_df = positions.pair_history(make_df(spark, "inventory_snapshot", rows))
    assert tuples(
        history_df, "latest_date", "latest_system_qty", "latest_physical_qty"
    ) == [(day(5), -1, -2)]


def test_roll_forward_drops_unmet_demand_and_makes_receipts_available_next_day(spark):
    transactions = [
        (0, "PICK", 9),
        (1, "PICK", 8),
        (1, "RECEIPT", 4),
        (2, "PICK", 1),
        (3, "PICK", 7),
        (4, "RECEIPT", 2),
    ]
    balances_df = timelines.roll_forward(
        make_df(
            spark,
            "inventory_snapshot",
            [snapshot(0, "S", "B", 5), snapshot(2, "S", "B", 70)],
        ),
        make_df(
            spark,
            "stock_transactions",
            [
                movement(n, "S", "B", movement_type, qty)
                for n, movement_type, qty in transactions
            ],
        ),
    )
    assert tuples(
        balances_df.orderBy("movement_date"), "opening_qty", "picked_qty", "closing_qty"
    ) == [
        (5, 5, 4),
        (4, 1, 3),
        (3, 3, 0),
        (0, 0, 2),
    ]


def test_transfer_groups_link_only_outbound_to_inbound_locations(spark):
    legs = [
        ("A", "OUT", "t1"),
        ("B", "IN", "t1"),
        ("C", "OUT", "t2"),
        ("B", "IN", "t2"),
    ]
    legs += [
        ("D", "OUT", "t3"),
        ("E", "OUT", "t3"),
        ("F", "OUT", " "),
        ("G", "IN", " "),
    ]
    rows = [
        movement(0, "S", location, f"TRANSFER_{direction}", paper=reference)
        for location, direction, reference in legs
    ]
    expected = [(location, "A", 3) for location in "ABC"] + [
        (location, location, 1) for location in "DEFG"
    ]
    assert_same_rows(
        movements.transfer_groups(make_df(spark, "stock_transactions", rows)), expected
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_kpi_cards_require_each_metric_exactly_once(spark, copies):
    first_metric, *other_metrics = (metric for metric, _ in kpis.CARDS.values())
    metrics_df = make_df(
        spark,
        "metric_name string, metric_value double",
        [(name, 1.0) for name in other_metrics + [first_metric] * copies],
    )
    with pytest.raises(PySparkException, match=f"{first_metric} exactly once"):
        kpis.kpi_cards(metrics_df).collect()


def test_snapshots_are_pruned_and_hash_aggregated_before_any_shuffle(spark, small_dir):
    plan = plan_of(queries.operating_rates(spark, small_dir))
    assert (
        "SortAggregate" not in plan
        and "zone" not in plan
        and "IsNotNull(location)" in plan
    )


def is_within_rank(estimate, values, probability, relative_error):
    last_index = len(values) - 1
    sorted_values = sorted(values)
    low = math.floor((probability - relative_error) * last_index)
    high = math.ceil((probability + relative_error) * last_index)
    return sorted_values[low] <= estimate <= sorted_values[high]


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir", "empty_dir"])
def test_approx_thresholds_are_within_tolerance_with_exact_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    estimates = tuples(queries.approx_materiality_thresholds(spark, data_dir))
    assert [row[0] for row in estimates] == list(replenishment.MATERIALITY_MEASURES)
    for measure, sku_count, threshold, at_or_above_count in estimates:
        values = [
            value
            for (value,) in sql_rows(
                f"SELECT {measure} FROM ({duckdb_sql.SKU_POSITION})", data_dir
            )
        ]
        assert (sku_count, at_or_above_count) == (
            len(values),
            sum(value >= threshold for value in values),
        )
        assert (
            is_within_rank(threshold, values, 0.75, 0.005) if values else threshold == 0
        )


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir"])
def test_approx_box_statistics_are_within_tolerance_with_exact_min_and_max(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    stock_value_sql = "SELECT zone, snapshot_date, (physical_qty * unit_cost)::DOUBLE FROM inventory_snapshot"
    for zone, snapshot_date, value in sql_rows(stock_value_sql, data_dir):
        if zone is not None and value is not None:
            groups[zone, snapshot_date.replace(day=1)].append(value)
    box_stats = tuples(queries.approx_box_statistics(spark, data_dir))
    assert len(box_stats) == len(groups)
    for zone, month, count, min_value, *quartiles, max_value in box_stats:
        values = groups[zone, month]
        assert (count, min_value, max_value) == (len(values), min(values), max(values))
        assert all(
            is_within_rank(estimate, values, p, 0.01)
            for estimate, p in zip(quartiles, (0.25, 0.5, 0.75))
        )

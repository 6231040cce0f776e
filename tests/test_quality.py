"""Tests covering both the passing and failing case of every data quality check."""

import pytest
from pyspark.sql.functions import lit

from tallyworks.inventory.analysis import InventoryAnalysis
from tallyworks.quality import outputs, repairs, sources, suite
from tests.clean_tables import EXPECTED, ROWS
from tests.support import by_key, day, make_df, tuples


def make_tables(spark, **overrides):
    return {
        name: make_df(spark, name, rows) for name, rows in (ROWS | overrides).items()
    }


def get_failed_checks(checks_df):
    assert checks_df.filter("(status = 'PASS') <> (records_affected = 0)").isEmpty()
    return by_key(checks_df.filter("status = 'FAIL'"), "check_name", "records_affected")


@pytest.fixture(scope="module")
def clean(spark):
    return InventoryAnalysis(make_tables(spark))


def test_clean_data_passes_all_26_checks(clean):
    assert (
        list(
            by_key(
                suite.quality_report(clean, EXPECTED), "check_name", "status"
            ).values()
        )
        == ["PASS"] * 26
    )


def test_completeness_checks_count_blank_cells_and_duplicate_rows(spark):
    invalid_rows = {name: rows + [rows[0]] * 2 for name, rows in ROWS.items()}
    invalid_rows["inventory_snapshot"] = [(day(0), None, " ", "Z", 1, 1, 2)] * 2
    failures = get_failed_checks(
        sources.completeness_checks(make_tables(spark, **invalid_rows))
    )
    assert {name.partition(".")[0]: count for name, count in failures.items()} == {
        **dict.fromkeys(ROWS, 2),
        "inventory_snapshot": 5,
    }


def test_every_source_rule_can_fail(spark):
    invalid_tables = make_tables(
        spark,
        inventory_snapshot=[
            (day(0), "A", "B1", "Z", -1, -1, 3),
            (day(180), None, "B1", "Z", None, -1, 2),
        ],
        stock_transactions=ROWS["stock_transactions"][1:],
        demand_orders=[("O", day(5), "a", 1, 2, day(9), day(4), "Trade")],
        cycle_counts=[],
    )
    expected = {check.name: 1 for check in sources.build_rules(EXPECTED)}
    assert len(expected) == 12
    count_overrides = {"sku_reference_integrity": 2, "non_negative_inventory": 2}
    assert (
        get_failed_checks(sources.rule_checks(invalid_tables, EXPECTED))
        == expected | count_overrides
    )


def test_every_output_check_fails_on_invalid_queues(clean):
    skus = clean.replenishment_queue
    bins = clean.count_queue
    stockouts = clean.stockout_report
    checks_df = outputs.queue_checks(
        outputs.expected_queue_sizes(clean),
        skus.union(
            skus.filter("sku = 'A'").withColumn("replenishment_tier", lit("Urgent"))
        ),
        bins.union(
            bins.filter("sku = 'A'").withColumn("control_tier", lit(None))
        ).selectExpr("*", "1 AS StockOut"),
        stockouts.union(stockouts.withColumn("action_flag", lit(None))),
    )
    assert get_failed_checks(checks_df) == {check.name: 1 for check in outputs.CHECKS}


def test_orphan_skus_map_to_likely_master_sku(spark):
    orders = [{"order_id": "O", "sku": sku} for sku in (" a ", "ß", None)]
    products = [{"sku": sku} for sku in ("A", "A ", "A", "B", "C", "SS")]
    orphans_df = repairs.find_orphan_skus(
        make_tables(spark, demand_orders=orders, product_master=products)
    )
    assert by_key(orphans_df, "sku", "likely_sku") == {
        " a ": "A",
        "ß": None,
        None: None,
    }


def test_snapshot_gaps_exceed_smallest_modal_interval(spark):
    rows = [
        (day(offset), "A", "B1", "Z", 1, 1, 2) for offset in (0, 7, 7, 14, 16, 18, 19)
    ]
    gaps_df = repairs.find_snapshot_gaps(make_df(spark, "inventory_snapshot", rows))
    assert sorted(tuples(gaps_df, "previous_date", "step_days", "usual_step_days")) == [
        (day(0), 7, 2),
        (day(7), 7, 2),
    ]

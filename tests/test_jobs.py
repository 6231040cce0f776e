"""End-to-end job tests covering outputs, input validation, idempotency and recovery from partial failures."""

import csv
import logging
from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error, spark_partition_id, when

from tallyworks.finance.cash_flow import cash_flow, monthly_ledger
from tallyworks.inventory.analysis import InventoryAnalysis
from tallyworks.plans import (
    deliveries,
    feed_loads,
    finance_run,
    inventory_runs,
    management_package,
    table_edits,
)
from tallyworks.plans.requests import ReportRequest, run_requests
from tallyworks.plans.source_repair import CHECKS_TABLE, repair, repair_sources
from tallyworks.sources.errors import SourceError
from tallyworks.sources.schemas import FINANCE_SCHEMAS, INVENTORY_SCHEMAS, SCHEMAS
from tallyworks.sources.store import PARTITION, Batch, TableStore
from tallyworks.sources.tables import open_tables
from tests.clean_tables import EXPECTED, ROWS, write_clean_tables
from tests.support import JOB_FAILURE, assert_same_rows, by_key, day, make_df, tuples


def write_feeds(feed_dir, tables):
    feed_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        with open(feed_dir / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([SCHEMAS[name].names, *rows])
    return str(feed_dir)


def read_report_rows(store, name):
    """Read a CSV report's part files in filename order and return the rows as dicts."""
    (report_dir,) = store.paths(name)
    part_files = sorted(Path(report_dir).glob("part-*"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def inject_failure(df):
    """Return a version of the DataFrame that raises when evaluated, simulating a cluster failure."""
    first_col = df.columns[0]
    return df.withColumn(
        first_col,
        when(spark_partition_id() < 0, col(first_col)).otherwise(
            raise_error("stopped")
        ),
    )


def test_inventory_load_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path):
    invalid_rows = [
        (day(0), "X", "B1", None, 1, 1, 2),
        (day(0), "A", None, "Z", None, 1, 2),
    ]
    feed_dir = write_feeds(
        tmp_path / "feeds",
        ROWS | {"inventory_snapshot": ROWS["inventory_snapshot"] + invalid_rows},
    )
    for _ in range(2):
        totals_df = feed_loads.load_inventory(spark, feed_dir, str(tmp_path / "store"))
    assert tuples(totals_df.filter("source = 'inventory_snapshot'")) == [
        ("inventory_snapshot", 6, 4, 2, 3, 21)
    ]
    store = open_tables(spark, tmp_path / "store")
    for name, rows in ROWS.items():
        assert_same_rows(store[name], rows)
    reasons = by_key(store[feed_loads.QUARANTINE_TABLE], "sku", "reason")
    assert reasons == {"X": "unknown sku", "A": "missing location, system_qty"}


def test_loaded_snapshots_are_sorted_by_sku_location_and_date(spark, tmp_path):
    rows_by_date = [
        (day(day_offset), sku, "B1", "Z", 1, 1, 2)
        for day_offset in range(3)
        for sku in "CAB"
    ]
    feed_dir = write_feeds(
        tmp_path / "feeds", ROWS | {"inventory_snapshot": rows_by_date}
    )
    feed_loads.load_inventory(spark, feed_dir, str(tmp_path / "store"))
    stored_rows = tuples(
        open_tables(spark, tmp_path / "store")["inventory_snapshot"],
        "sku",
        "snapshot_date",
    )
    assert stored_rows == [
        (sku, day(day_offset)) for sku in "ABC" for day_offset in range(3)
    ]


@pytest.mark.parametrize(
    "old, new",
    [("sku,location", "location,sku"), ("count_id", "COUNT_ID"), (",0,", ",x,")],
)
def test_load_writes_nothing_on_header_mismatch_or_malformed_value(
    spark, tmp_path, old, new
):
    feed_dir = write_feeds(tmp_path / "feeds", ROWS)
    feed_path = tmp_path / "feeds" / "cycle_counts.csv"
    feed_path.write_text(feed_path.read_text().replace(old, new))
    with pytest.raises(JOB_FAILURE):
        feed_loads.load_inventory(spark, feed_dir, str(tmp_path / "store"))
    assert not TableStore(spark, tmp_path / "store")


@pytest.mark.parametrize(
    "job", [feed_loads.load_inventory, inventory_runs.run_analysis]
)
def test_job_fails_before_writing_on_missing_or_empty_source(spark, tmp_path, job):
    with pytest.raises(SourceError, match="missing"):
        job(spark, write_feeds(tmp_path / "feeds", {}), str(tmp_path / "out"))
    with pytest.raises(SourceError, match="no rows"):
        job(
            spark,
            write_feeds(tmp_path / "feeds", ROWS | {"cycle_counts": []}),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_finance_reports_export_from_loaded_feeds(spark, tmp_path):
    tables = {
        "sales_orders": [("O1", day(0), "r", "c", "p", 3, "0.10", None, 30)] * 2,
        "cash_receipts": [("R1", None, None, None)],
        "operating_expenses": [],
    }
    totals_df = feed_loads.load_finance(
        spark, write_feeds(tmp_path / "feeds", tables), str(tmp_path / "store")
    )
    assert [float(value) for value in totals_df.first()] == [2, 1, 0, 0.6, 0]
    export_summary_df = finance_run.export_reports(
        spark, str(tmp_path / "store"), str(tmp_path / "reports"), day(5)
    )
    assert set(by_key(export_summary_df, "report", "row_count").values()) == {1}
    assert (
        read_report_rows(TableStore(spark, tmp_path / "reports"), "receivables_aging")[
            0
        ]["remaining_balance"]
        == "0.60"
    )


def test_finance_reports_are_sorted_previewed_and_queryable(
    wide_spark, small_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tallyworks"):
        totals = by_key(
            finance_run.export_reports(wide_spark, small_dir, str(tmp_path)),
            "report",
            "control_total",
        )
    ages = [
        row["days_outstanding"]
        for row in read_report_rows(
            TableStore(wide_spark, tmp_path), "receivables_aging"
        )
    ]
    assert ages == sorted(ages, key=lambda age: (not age, -int(age or 0)))
    final_cash_flow = wide_spark.sql(
        "SELECT max_by(cumulative_operating_cash_flow, month) FROM management_summary"
    ).first()
    assert totals["cash_flow_summary"] == final_cash_flow[0]
    assert [
        message.count("\n") - 1
        for message in caplog.messages
        if "first rows" in message
    ] == [12, 10]


@pytest.fixture(scope="module")
def clean_reports(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("clean")
    totals_df = inventory_runs.run_analysis(
        spark,
        write_clean_tables(data_dir),
        str(data_dir / "reports"),
        expected=EXPECTED,
    )
    return TableStore(spark, data_dir / "reports"), by_key(
        totals_df, "report", "control_total"
    )


@pytest.fixture
def reports(spark, clean_reports, tmp_path):
    """Return a copy of the clean dataset's reports that a test can safely modify."""
    store_copy = TableStore(spark, tmp_path / "reports")
    store_copy.write(export=clean_reports[0])
    return store_copy


def test_reports_have_expected_columns_sort_order_and_exposure_totals(clean_reports):
    store, totals = clean_reports
    assert {
        name: list(read_report_rows(store, name)[0]) for name in store
    } == management_package.REPORT_COLUMNS
    assert [
        row["priority_rank"]
        for row in read_report_rows(store, "sku_location_count_priorities")
    ] == ["1", "2", "3"]
    exposure_reports = (
        "sku_replenishment_priorities",
        "sku_location_count_priorities",
        "location_variance_summary",
    )
    assert {totals[name] for name in exposure_reports} == {6}


def test_released_package_is_unchanged_when_next_release_fails_validation(
    spark, reports, tmp_path
):
    dirs = str(tmp_path / "reports"), str(tmp_path / "package")
    assert tuples(management_package.release_package(spark, *dirs).as_row(spark)) == [
        (26, 26, "", True)
    ]
    package = TableStore(spark, dirs[1])
    assert [package.rows_written(name) for name in package] == [1, 12, 1, 3, 1]
    assert (
        read_report_rows(package, "top_count_priorities")[0]["exposure_text"] == "$6.00"
    )

    status = expr("IF(check_name LIKE '%shipments', 'pass', status)")
    checks_df = reports[management_package.CHECKS_REPORT].withColumn("status", status)
    reports.write(export={management_package.CHECKS_REPORT: checks_df})
    with pytest.raises(
        management_package.PackageValidationError,
        match="delayed_shipments.*partial_shipments",
    ):
        management_package.release_package(spark, *dirs)
    assert TableStore(spark, dirs[1]).version == package.version


def test_corrupt_reports_fail_package_validation(reports):
    # Simulate corruption: a missing column, a duplicated part file and an extra file with the wrong header.
    reports.write(export={"kpi_summary": reports["kpi_summary"].drop("metric_unit")})
    (stockout_dir,), (location_dir,) = reports.paths(
        "stockout_risk_report"
    ), reports.paths("location_variance_summary")
    Path(stockout_dir, "extra.csv").write_text(
        next(Path(stockout_dir).glob("part-*")).read_text()
    )
    Path(location_dir, "extra.csv").write_text("other,header\n1,2\n")
    result = management_package.validate_reports(reports)
    assert not result.passed and not result.failed_checks
    assert result.damaged_reports == {
        "kpi_summary": "lacks the columns metric_unit",
        "stockout_risk_report": "has 2 rows, not 1",
        "location_variance_summary": "can't be read as it was written",
    }


def test_package_is_not_written_when_reports_are_missing(spark, tmp_path):
    with pytest.raises(
        management_package.PackageValidationError, match="kpi_summary is missing"
    ):
        management_package.release_package(
            spark, str(tmp_path / "reports"), str(tmp_path / "package")
        )
    assert not (tmp_path / "package").exists()


def test_strict_analysis_writes_queues_and_reports(spark, tmp_path):
    summary_df = inventory_runs.run_strict_analysis(
        spark, write_clean_tables(tmp_path), str(tmp_path / "out")
    )
    assert tuples(summary_df.filter("section = 'check'"), "records", "status") == [
        (3, "PASS"),
        (1, "FAIL"),
        (1, "PASS"),
    ]
    store = TableStore(spark, tmp_path / "out")
    assert tuples(store["tier_counts"], "item", "records") == [
        ("Critical", 1),
        ("Routine", 2),
        ("High", 1),
    ]
    assert (
        tuples(store["urgent_skus"], "sku") == [("A",)]
        and store.rows_written("movement_mix") == 6
    )


def test_append_text_rows_casts_valid_rows_and_rejects_invalid_rows(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.write(
        replace={
            "t": make_df(spark, "name string, day date, n int", [(" old ", None, None)])
        }
    )
    batch = [[" a ", " 2025-01-02 ", " 3"], ["", "2025-01-02", None]]
    batch += [["b", "", "1"], ["c", "2025-01-02", "1.5"], ["d"], None]
    for _ in range(2):
        table_edits.append_text_rows(
            store, "t", make_df(spark, "row array<string>", zip(batch)), Batch("monday")
        )
    assert_same_rows(
        store["t"], [(" old ", None, None), ("a", day(1), 3), ("", day(1), None)]
    )
    reasons = sorted(reason for (reason,) in tuples(store["t_rejected"], "reason"))
    assert reasons == [
        "day can't be cast",
        "expected 3 values",
        "expected 3 values",
        "n can't be cast",
    ]


def test_delete_is_atomic_and_idempotent(wide_spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, None)]
    store = TableStore(wide_spark, tmp_path)
    keys_df = make_df(wide_spark, "k string", zip(["a", "a", "z", None]))
    store.write(replace={"t": make_df(wide_spark, "n int, key string", rows)})
    with pytest.raises(JOB_FAILURE):
        table_edits.delete_keys(store, "t", "key", inject_failure(keys_df))
    assert_same_rows(TableStore(wide_spark, tmp_path)["t"], rows)
    for _ in range(2):
        table_edits.delete_keys(store, "t", "key", keys_df)
        assert_same_rows(TableStore(wide_spark, tmp_path)["t"], rows[2:])


@pytest.mark.parametrize("kind", ["replace", "export", "patch"])
def test_delete_rewrites_only_files_with_matching_keys(wide_spark, mounted, kind):
    df = wide_spark.range(0, 60, 1, 6).selectExpr("'x' AS _metadata", "id")
    input_df = (
        df.withColumn(PARTITION, expr("'day:' || id DIV 30")) if kind == "patch" else df
    )
    store = TableStore(wide_spark, f"{mounted}/t/50% off")
    store.write(**{kind: {"t": input_df}})
    original_files, deleted_keys = set(store["t"].inputFiles()), []
    for keys, affected_count in [
        ([3, 4, 35], 2),
        ([5, *range(10, 20)], 2),
        ([3, 99], 0),
    ]:
        files_before, version, deleted_keys = (
            set(store["t"].inputFiles()),
            store.version,
            deleted_keys + keys,
        )
        table_edits.delete_keys(
            store, "t", "id", make_df(wide_spark, "k bigint", zip(keys))
        )
        store = TableStore(wide_spark, f"{mounted}/t/50% off")
        assert_same_rows(
            store["t"],
            [("x", row_id) for row_id in range(60) if row_id not in deleted_keys],
        )
        assert len(
            files_before - set(store["t"].inputFiles())
        ) == affected_count and store.version == version + bool(affected_count)
    assert len(original_files & set(store["t"].inputFiles())) == 3
    assert len(store.unused_files()) >= 3 and not set(store.unused_files()) & set(
        store.paths("t")
    )
    if kind == "patch":
        store.write(patch={"t": input_df.filter("id = 0")})
        assert store["t"].count() == 1 + 29
    for _ in range(2):
        table_edits.delete_keys(store, "t", "id", wide_spark.range(60))
        assert store["t"].isEmpty()
    unused_paths = tuple(
        path.rpartition("50% off")[2]
        for path in store.unused_files() + store.unused_folders()
    )
    assert all(
        unquote(file).rpartition("50% off")[2].startswith(unused_paths)
        for file in original_files
    )


@pytest.mark.parametrize("order", ["abca", "cbab"])
def test_snapshot_merge_is_independent_of_batch_order(spark, tmp_path, order):
    retained_row = (day(9), "A", "B", "Z", 1, 5, 2)
    old_row = (day(-300), "A", "B", None, 1, 1, 2)
    new_row = (day(10), "A", "B", "Z", 1, 1, 2)
    batches = {
        "a": [
            (day(9), "A", "B", "Z", 9, 4, 9),
            new_row,
            (day(9), None, "B", "Z", 1, 1, 2),
        ],
        "b": [retained_row, retained_row],
        "c": [(day(9), "A", "B", None, 1, 5, 2), old_row],
    }
    for batch_id in order:
        deliveries.merge_snapshots(
            TableStore(spark, tmp_path),
            batch_id,
            make_df(spark, "inventory_snapshot", batches[batch_id]),
        )
    store = TableStore(spark, tmp_path)
    assert_same_rows(
        store[deliveries.SNAPSHOTS_TABLE], [retained_row, old_row, new_row]
    )
    assert tuples(store[feed_loads.QUARANTINE_TABLE], "reason") == [("missing sku",)]


def test_merge_can_be_retried_after_failure_and_preserves_other_partitions(
    spark, tmp_path
):
    first_df, second_df = (
        make_df(spark, "inventory_snapshot", [row])
        for row in ROWS["inventory_snapshot"][:2]
    )
    store = TableStore(spark, tmp_path)
    with pytest.raises(JOB_FAILURE):
        deliveries.merge_snapshots(store, "first", inject_failure(first_df))
    deliveries.merge_snapshots(store, "first", first_df)
    files_before = set(store[deliveries.SNAPSHOTS_TABLE].inputFiles())
    deliveries.merge_snapshots(store, "second", second_df)
    assert store[deliveries.SNAPSHOTS_TABLE].count() == 2 and files_before < set(
        store[deliveries.SNAPSHOTS_TABLE].inputFiles()
    )


def test_late_arriving_batches_restate_cash_flow(spark, tmp_path):
    january = date(2024, 1, 9)
    march = date(2024, 3, 9)
    sale = ("r", "c", "p", 1, 100, 60, 0)
    batches = {
        "one": (
            [("O2", march, *sale)],
            [("R1", "O1", january, 70)],
            [("E1", march, "rent", "r", 20)],
        ),
        "two": ([("O1", january, *sale)], [("R1", "O1", january, 70)], []),
    }
    cumulative = []
    for batch_id in ("one", "two", "one"):
        store = TableStore(spark, tmp_path)
        batch_dfs = [
            make_df(spark, table, rows)
            for table, rows in zip(FINANCE_SCHEMAS, batches[batch_id])
        ]
        deliveries.refresh_cash_flow(store, batch_id, *batch_dfs)
        cumulative.append(
            tuples(
                store[deliveries.CASH_FLOW_TABLE].orderBy("month"),
                "cumulative_operating_cash_flow",
            )
        )
    assert cumulative == [[(-20,)], [(140,), (120,)], [(140,), (120,)]]
    combined_dfs = (
        make_df(spark, table, first + second)
        for table, first, second in zip(FINANCE_SCHEMAS, *batches.values())
    )
    assert_same_rows(
        store[deliveries.CASH_FLOW_TABLE], cash_flow(monthly_ledger(*combined_dfs))
    )


def test_merge_writes_one_file_per_day_regardless_of_input_partitioning(
    wide_spark, tmp_path
):
    rows = [(day(i % 3), f"S{i}", "B", "Z", 1, 1, 1) for i in range(300)]
    store = TableStore(wide_spark, tmp_path)
    deliveries.merge_snapshots(
        store, "first", make_df(wide_spark, "inventory_snapshot", rows)
    )
    assert len(store[deliveries.SNAPSHOTS_TABLE].inputFiles()) == 3


def test_analysis_limits_snapshot_scans_and_always_logs_row_counts(
    wide_spark, small_dir, tmp_path, monkeypatch
):
    tables = {
        name: open_tables(wide_spark, small_dir)[name] for name in INVENTORY_SCHEMAS
    }
    snapshots_df = tables["inventory_snapshot"]
    rows_read = wide_spark.sparkContext.accumulator(0)
    log_messages = []

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    (
        row_count,
        tables["inventory_snapshot"],
    ) = snapshots_df.count(), snapshots_df.mapInArrow(
        count_rows_read, snapshots_df.schema
    )
    InventoryAnalysis(tables).kpi_summary.collect()
    assert rows_read.value == 2 * row_count

    monkeypatch.setattr(inventory_runs, "load_sources", lambda *_: tables)
    monkeypatch.setattr(
        inventory_runs.log,
        "info",
        lambda message, *args: log_messages.append(message % args),
    )
    monkeypatch.setattr(inventory_runs.log, "disabled", True)
    rows_read.value = 0
    inventory_runs.run_analysis(wide_spark, small_dir, str(tmp_path)).collect()
    assert rows_read.value == 4 * row_count
    assert (
        f"inventory_snapshot has {row_count} rows" in log_messages
        and len(log_messages) == len(tables) + 12
    )


def test_finance_previews_run_at_any_log_level(spark, small_dir, tmp_path, monkeypatch):
    preview_line_counts = []
    monkeypatch.setattr(
        finance_run.log,
        "info",
        lambda _, name, lines: preview_line_counts.append(lines.count("\n")),
    )
    monkeypatch.setattr(finance_run.log, "disabled", True)
    finance_run.export_reports(spark, small_dir, str(tmp_path))
    assert preview_line_counts == [12, 10]


def test_repair_assigns_first_matching_outcome_and_keeps_max_row_per_key(spark):
    def make_order(order_id, sku="A", ordered=5, shipped=5, segment="Trade"):
        return order_id, day(1), sku, ordered, shipped, day(2), None, segment

    expected_rejected = [
        (*make_order("1", ordered=6), "duplicate"),
        (*make_order("1", ordered=6, segment=None), "superseded"),
        (*make_order("1"), "superseded"),
        (*make_order("1"), "superseded"),
        (*make_order("1", ordered=7, shipped=8), "impossible"),
        (*make_order("2", "Ä", shipped=8), "unknown_sku"),
        (*make_order("3", "X", shipped=None), "incomplete"),
        (*make_order("4", ""), "incomplete"),
    ]
    products_df = make_df(spark, "product_master", [{"sku": "a "}, {"sku": "ä"}])
    raw_df = make_df(
        spark,
        "demand_orders",
        [make_order("1", " a", 6), *(row[:-1] for row in expected_rejected)],
    )
    valid_df, rejected_df = repair("demand_orders", raw_df, products_df)
    assert tuples(valid_df) == [make_order("1", "A", 6)]
    assert_same_rows(rejected_df, expected_rejected)
    rerun_valid_df, rerun_rejected_df = repair("demand_orders", valid_df, products_df)
    assert tuples(rerun_valid_df) == tuples(valid_df) and rerun_rejected_df.isEmpty()


def test_repaired_sources_pass_targeted_quality_checks(spark, messy_dir, tmp_path):
    outcomes_df = repair_sources(spark, messy_dir, str(tmp_path))
    raw_tables = open_tables(spark, messy_dir)
    store = TableStore(spark, tmp_path)
    totals = by_key(
        outcomes_df.groupBy("source").agg(F.sum("records").alias("records")),
        "source",
        "records",
    )
    assert totals == {name: raw_tables[name].count() for name in INVENTORY_SCHEMAS}
    assert store.version == 1 and all(
        store[name].dtypes == raw_tables[name].dtypes for name in INVENTORY_SCHEMAS
    )
    statuses = by_key(store[CHECKS_TABLE], "check_name", "status")
    targeted_checks = [
        "sku_reference_integrity",
        "non_negative_inventory",
        "shipped_not_over_ordered",
    ]
    assert len(statuses) == 26 and {statuses[name] for name in targeted_checks} == {
        "PASS"
    }


def test_request_failures_are_isolated_and_rerun_overwrites_results(
    spark, small_dir, tmp_path
):
    requests = [
        ReportRequest(
            "car_top_makers", {"manufacturers": "Nobody"}, "sales_in_thousands"
        ),
        ReportRequest("table_preview", {"count": 4}, "row_no"),
        ReportRequest("no_such_report"),
        ReportRequest("table_preview", {"rows": 4}),
        ReportRequest("receivables_aging", {"as_of_date": "soon"}),
        ReportRequest("medal_leaderboard", {"top": 7}),
        ReportRequest("medal_leaderboard", {"years": "recent"}),
        ReportRequest("adjustment_approval_review", {"threshold": float("nan")}),
        ReportRequest("adjustment_approval_review", {"threshold": 1e300}),
    ]
    outcomes = tuples(
        run_requests(spark, small_dir, str(tmp_path), requests),
        "status",
        "row_count",
        "control_total",
    )
    assert outcomes == [("ok", 0, 0), ("ok", 4, 10)] + [("failed", None, None)] * 7
    request_record = (
        TableStore(spark, tmp_path)["requests"].filter("request_no = 5").first()
    )
    assert (
        request_record.arguments == '{"as_of_date": "soon"}'
        and "Invalid as_of_date" in request_record.error
    )

    run_requests(spark, small_dir, str(tmp_path), requests[1:3])
    store = TableStore(spark, tmp_path)
    assert set(store) == {"requests", "result_1"} and store["result_1"].count() == 4

"""Check that larger inputs increase the task count, not the task size, without changing the results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, lit, spark_partition_id

from tallyworks import session
from tallyworks.operators.joins import build_hot_key_condition, get_shuffle_partitions
from tallyworks.plans import deliveries, feed_loads, source_repair
from tallyworks.plans import duckdb_sql as plans_sql
from tallyworks.plans import queries as plans
from tallyworks.quality import duckdb_sql as quality_sql
from tallyworks.quality import queries as quality
from tallyworks.quality import repairs, sources
from tallyworks.sources.store import TableStore
from tests.clean_tables import ROWS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    tuples,
    write_parquet,
)
from tests.test_jobs import write_feeds

SNAPSHOTS = [
    (
        day(day_offset),
        sku,
        f"B{bin_index}",
        "Z",
        day_offset * bin_index,
        day_offset * bin_index,
        2,
    )
    for day_offset in range(70)
    for sku in "ABC"
    for bin_index in range(20)
]


@pytest.fixture
def narrow_spark(spark):
    """Return a session that defaults to a single partition for scans and shuffles."""
    return session.derived_session(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.files.minPartitionNum": "1"},
    )


@pytest.fixture
def large_dir(tmp_path, monkeypatch):
    """Write the source tables and lower the target task size so the snapshots span several tasks."""
    for name, rows in (
        ROWS | {"inventory_snapshot": SNAPSHOTS + SNAPSHOTS[::100]}
    ).items():
        write_parquet(tmp_path / "sources" / f"{name}.parquet", name, rows)
    snapshots_path = tmp_path / "sources" / "inventory_snapshot.parquet"
    pq.write_table(pq.read_table(snapshots_path), snapshots_path, row_group_size=200)
    monkeypatch.setattr(session, "TASK_BYTES", 6000, raising=False)
    monkeypatch.setattr(session, "TASK_ROWS", 600, raising=False)
    return str(tmp_path / "sources")


def capture_snapshot_args(monkeypatch, module, func_name):
    """Spy on a function and return a list that captures each snapshot DataFrame passed as its first argument."""
    original_func = getattr(module, func_name)
    captured_dfs = []

    def spy(df, *args):
        if "snapshot_date" in df.columns:
            captured_dfs.append(df)
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return captured_dfs


def assert_small_partitions(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        max(partition_sizes) <= len(SNAPSHOTS) / 3 and get_shuffle_partitions(df) >= 3
    )


def test_repair_uses_small_partitions_and_clusters_snapshots_by_bin(
    narrow_spark, large_dir, tmp_path, monkeypatch
):
    captured_dfs = capture_snapshot_args(monkeypatch, source_repair, "normalized")
    outcomes_df = plans.inventory_source_repair(
        narrow_spark, large_dir, str(tmp_path / "clean")
    )
    assert_matches_sql(outcomes_df, plans_sql.REPAIR_OUTCOMES, large_dir)
    bin_keys = tuples(
        TableStore(narrow_spark, tmp_path / "clean")["inventory_snapshot"],
        "sku",
        "location",
    )
    assert bin_keys == [key for key in dict.fromkeys(bin_keys) for _ in range(70)]
    assert_small_partitions(captured_dfs[0])
    assert narrow_spark.conf.get("spark.sql.shuffle.partitions") == "1"


@pytest.mark.parametrize("frequent, rare", [("1", None), (None, "1")])
def test_repair_handles_hot_and_rare_keys_consistently(wide_spark, frequent, rare):
    def build_expected_rows(order_id, copies):
        versions = [
            (6, 5, "Trade", "duplicate"),
            (6, 5, None, "superseded"),
            (7, 8, "Trade", "impossible"),
        ]
        return [
            (order_id, day(1), "A", ordered, shipped, day(2), None, segment, outcome)
            for ordered, shipped, segment, outcome in [
                (6, 5, "Trade", "kept"),
                *versions * copies,
            ]
        ]

    expected = build_expected_rows(frequent, 200) + build_expected_rows(rare, 2)
    raw_df = make_df(wide_spark, "demand_orders", [row[:-1] for row in expected])
    assert set(
        tuples(raw_df.filter(build_hot_key_condition(raw_df, ["order_id"])), "order_id")
    ) == {(frequent,)}
    valid_df, rejected_df = source_repair.repair(
        "demand_orders", raw_df, make_df(wide_spark, "product_master", [{"sku": "A"}])
    )
    assert_same_rows(
        valid_df.withColumn("outcome", lit("kept")).union(rejected_df), expected
    )


def test_duplicate_dates_are_counted_without_one_row_per_day(spark):
    epoch_days = [*range(-70, 70), -65, -64, -1, 0, 63, 63, 64, None, None]
    days_df = make_df(
        spark,
        "sku string, number int",
        [(sku, epoch_day) for sku in "AB" for epoch_day in epoch_days],
    )
    violations_df = sources._flaws_per_key(
        days_df.selectExpr("date_from_unix_date(number) AS day", "sku"), ("day", "sku")
    )
    assert tuples(
        violations_df.selectExpr("sum(_blanks)", "sum(_surplus)", "count(*)")
    ) == [(4, 16, 10)]


def test_merge_sizes_shuffle_partitions_for_existing_snapshots(
    narrow_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "TASK_ROWS", 100, raising=False)
    rows = [(day(0), f"S{i}", "B", "Z", 1, 1, 2) for i in range(450)]
    correction = (day(0), "S0", "B", "Z", 1, 9, 2)
    store = TableStore(narrow_spark, tmp_path)
    partition_counts = []

    def write_spy(**changes):
        partition_counts.append(
            get_shuffle_partitions(changes["patch"][deliveries.SNAPSHOTS_TABLE])
        )
        TableStore.write(store, **changes)

    monkeypatch.setattr(store, "write", write_spy)
    for name, batch_rows in {"all": rows, "correction": [correction]}.items():
        deliveries.merge_snapshots(
            store, name, make_df(narrow_spark, "inventory_snapshot", batch_rows)
        )
    assert partition_counts == [5, 5]
    assert_same_rows(store[deliveries.SNAPSHOTS_TABLE], [correction, *rows[1:]])


def test_key_checks_use_small_partitions(narrow_spark, large_dir, monkeypatch):
    captured_dfs = capture_snapshot_args(monkeypatch, sources, "_flaws_per_key")
    checks_df = quality.dq_required_and_unique(narrow_spark, large_dir)
    assert_matches_sql(checks_df, quality_sql.REQUIRED_AND_UNIQUE_CHECKS, large_dir)
    assert_small_partitions(*captured_dfs)


def test_book_stock_reconciliation_uses_small_partitions(
    narrow_spark, large_dir, monkeypatch
):
    captured_dfs = capture_snapshot_args(
        monkeypatch, repairs, "unexplained_book_changes"
    )
    intervals_df = quality.book_stock_reconciliation(narrow_spark, large_dir)
    assert_matches_sql(intervals_df, quality_sql.BOOK_STOCK_RECONCILIATION, large_dir)
    assert_small_partitions(*captured_dfs)


def test_inventory_load_sorts_snapshots_in_small_partitions(
    narrow_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "TASK_BYTES", 6000, raising=False)
    monkeypatch.setattr(session, "TASK_ROWS", 300, raising=False)
    narrow_spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    feeds = write_feeds(tmp_path / "feeds", ROWS | {"inventory_snapshot": SNAPSHOTS})
    feed_loads.load_inventory(narrow_spark, feeds, str(tmp_path / "store"))
    stored_df = TableStore(narrow_spark, tmp_path / "store")["inventory_snapshot"]
    assert_same_rows(stored_df, SNAPSHOTS)
    assert (
        max(size for _, size in stored_df.groupBy(input_file_name()).count().collect())
        <= len(SNAPSHOTS) / 3
    )


def test_quality_report_uses_small_partitions(narrow_spark, large_dir, monkeypatch):
    captured_dfs = capture_snapshot_args(monkeypatch, sources, "_flaws_per_key")
    assert_matches_sql(
        quality.dq_report(narrow_spark, large_dir),
        quality_sql.QUALITY_REPORT,
        large_dir,
    )
    assert_small_partitions(*captured_dfs)


def test_inventory_analysis_uses_small_partitions(narrow_spark, large_dir, monkeypatch):
    captured_dfs = capture_snapshot_args(monkeypatch, sources, "_flaws_per_key")
    totals_df = plans.inventory_analysis_run(narrow_spark, large_dir)
    assert_matches_sql(totals_df, plans_sql.INVENTORY_REPORT_TOTALS, large_dir)
    assert_small_partitions(*captured_dfs)


def test_report_package_uses_small_partitions(narrow_spark, large_dir, monkeypatch):
    captured_dfs = capture_snapshot_args(monkeypatch, sources, "_flaws_per_key")
    assert_matches_sql(
        plans.inventory_report_package(narrow_spark, large_dir),
        plans_sql.PACKAGE_VERDICT,
        large_dir,
    )
    assert_small_partitions(*captured_dfs)

"""Tests for the streaming jobs, which are stopped after each file delivery and restarted from their checkpoints."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.sources.folders import Folder
from tallyworks.sources.scratch import scratch_path
from tallyworks.sources.store import TableStore
from tallyworks.streaming import orders, runtime, stock
from tests.support import (
    assert_same_rows,
    by_key,
    day,
    make_df,
    plan_of,
    tuples,
    write_parquet,
)


class LandingFolder:
    """A landing directory that receives Parquet files for one source table and exposes them as a stream."""

    def __init__(self, spark, base_dir, table):
        self.folder = base_dir / table
        self.table = table
        self.numbers = count()
        self.folder.mkdir()
        self.stream = runtime.read_stream(spark, str(self.folder), table)

    def deliver(self, *rows):
        write_parquet(self.folder / f"{next(self.numbers)}.parquet", self.table, rows)
        return self.stream


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def products(spark):
    return make_df(
        spark,
        "product_master",
        [{"sku": "A", "reorder_point": 10}, {"sku": "A"}, {"sku": "B"}],
    )


def snapshot(day_offset, sku, location, system_qty, physical_qty):
    return day(day_offset), sku, location, None, system_qty, physical_qty, 1


def run_stream_failing_before_commit(monkeypatch, start_query):
    """Run a stream that fails after writing its batch but before the checkpoint commit, so a restart replays it."""
    original_write = TableStore.write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableStore, "write", write_then_fail)
        start_query().awaitTermination()


def test_late_snapshot_adds_bin_without_overwriting_newer_snapshot(
    spark, tmp_path, out, products, monkeypatch
):
    source = LandingFolder(spark, tmp_path, "inventory_snapshot")
    source.deliver(
        snapshot(50, "A", "B1", 9, 8),
        snapshot(50, "B", "B1", 1, 1),
        snapshot(50, "X", "B1", 1, 1),
    )
    stock.follow_positions(source.stream, products, out).awaitTermination()
    assert by_key(
        stock.current_positions(spark, out), "sku", "reorder_point_trigger"
    ) == {"A": "Y", "B": "N"}

    source.deliver(
        snapshot(1, "A", "B1", 99, 99),
        snapshot(-900, "A", "B2", 3, 3),
        snapshot(60, "A", "B1", None, 0),
    )
    run_stream_failing_before_commit(
        monkeypatch, lambda: stock.follow_positions(source.stream, products, out)
    )
    stock.follow_positions(source.stream, products, out).awaitTermination()
    expected = [("A", 2, 12, 11, day(50), "N"), ("B", 1, 1, 1, day(50), "N")]
    assert_same_rows(stock.current_positions(spark, out), expected)


def test_alert_fires_on_second_variance_day_and_is_updated_by_late_data(
    spark, tmp_path, out
):
    source = LandingFolder(spark, tmp_path, "inventory_snapshot")

    def ingest_and_get_alerts(*rows):
        stock.follow_variance_alerts(source.deliver(*rows), out).awaitTermination()
        return tuples(stock.variance_alerts(spark, out))

    assert (
        ingest_and_get_alerts(
            snapshot(5, "A", "B", 1, 2),
            snapshot(5, "A", "B", 1, 4),
            snapshot(6, "A", "B", 1, 1),
        )
        == []
    )
    assert ingest_and_get_alerts(snapshot(7, "A", "B", 2, 1)) == [
        ("A", "B", day(5), day(7), day(7), 2, 3)
    ]
    assert ingest_and_get_alerts(snapshot(-900, "A", "B", 9, 0)) == [
        ("A", "B", day(-900), day(5), day(7), 3, 9)
    ]


def test_movements_are_deduplicated_across_restarts(spark, tmp_path, out, monkeypatch):
    source = LandingFolder(spark, tmp_path, "stock_transactions")
    pick = {
        "transaction_id": "M1",
        "transaction_date": day(3),
        "transaction_type": "PICK",
        "quantity": 4,
    }
    stock.follow_daily_movements(
        source.deliver(pick, pick, {"transaction_id": "M2"}), out
    ).awaitTermination()
    source.deliver(pick, pick | {"quantity": None})
    run_stream_failing_before_commit(
        monkeypatch, lambda: stock.follow_daily_movements(source.stream, out)
    )
    stock.follow_daily_movements(source.stream, out).awaitTermination()
    assert tuples(stock.daily_movements(spark, out)) == [(day(3), "<NA>", "PICK", 2, 4)]


def test_open_balances_apply_early_receipts_and_exclude_paid_orders(
    spark, tmp_path, out
):
    sales = LandingFolder(spark, tmp_path, "sales_orders")
    receipts = LandingFolder(spark, tmp_path, "cash_receipts")

    def refresh_balances():
        orders.follow_balances(sales.stream, receipts.stream, out).awaitTermination()
        return tuples(orders.open_balances(spark, out))

    receipts.deliver(
        ("R1", "O", day(0), 30), ("R2", "refunded", day(0), -5), ("R3", None, day(0), 1)
    )
    assert refresh_balances() == []
    sales.deliver(*[("O", day(2), "r", "c", "p", 5, 10, 1, 0)] * 2)
    assert refresh_balances() == [("O", day(2), 100, 30, 70, day(0))]
    receipts.deliver(("R4", "O", day(900), 70))
    assert refresh_balances() == []


def test_order_routing_is_idempotent_on_batch_replay(
    spark, tmp_path, out, products, monkeypatch
):
    source = LandingFolder(spark, tmp_path, "demand_orders")
    invalid = {
        "missing_field": (None, 1, 2, day(2), day(0)),
        "unknown_sku": ("a", 1, 2, day(2), day(0)),
        "shipped_over_ordered": ("A", 1, 2, day(2), day(0)),
        "shipped_before_order": ("A", 1, 1, day(2), day(0)),
    }
    valid = ("good", day(1), "A", 1, 0, day(2), None, None)
    source.deliver(
        valid,
        *((verdict, day(1), *values, None) for verdict, values in invalid.items()),
    )
    run_stream_failing_before_commit(
        monkeypatch, lambda: orders.follow_order_quality(source.stream, products, out)
    )
    orders.follow_order_quality(source.deliver(valid), products, out).awaitTermination()
    assert by_key(
        orders.order_verdicts(spark, out), "verdict", "records"
    ) == dict.fromkeys(invalid, 1) | {"accepted": 2}
    assert (
        TableStore(spark, out)[orders.QUARANTINED_ORDERS]
        .filter("order_id <> verdict")
        .isEmpty()
    )


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    table = runtime.KeyedTable(TableStore(spark, tmp_path), "t", ["key"], growth=1.5)
    for rows in ([("a", 9), (None, 9)], [("a", 5)], [("b", 1)], [(None, None)]):
        table.upsert(make_df(spark, "key string, n int", rows))
    assert by_key(table.read(), "key", "n") == {"a": 5, "b": 1, None: None}
    assert len(table.store.paths("t")) == 2


def test_sparse_upsert_write_volume_is_independent_of_table_size(spark, tmp_path):
    def make_batch(row_count, step, batch_id):
        ids_df = spark.range(0, row_count * step, step)
        return ids_df.selectExpr(
            "id DIV 2 AS sku",
            "id % 2 AS bin",
            f"{batch_id} AS n",
            f"xxhash64(id, {batch_id}) AS noise",
        )

    bytes_written = []
    for size in (50_000, 500_000):
        table = runtime.KeyedTable(
            TableStore(spark, tmp_path / str(size)), "t", ["sku", "bin"]
        )
        table.upsert(make_batch(size, 1, 0))
        (base_path,), base_version = table.store.paths("t"), table.store.version
        for batch_id in range(1, 10):
            table.upsert(make_batch(1000, size // 1000, batch_id))
        bytes_written.append(
            Folder(spark, tmp_path / str(size)).size() - Folder(spark, base_path).size()
        )
        assert (
            table.store.paths("t")[0] == base_path and len(table.store.paths("t")) <= 5
        )
    assert bytes_written[1] < 1.2 * bytes_written[0] and table.read().count() == size

    expected = [
        row
        for sku in range(0, size // 2, size // 2000)
        for row in [(sku, 0, 9), (sku, 1, 0)]
    ]
    assert_same_rows(table.read_changed(base_version).drop("noise"), expected)
    assert "PushedFilters: [In(sku" in plan_of(table.read_changed(base_version))


def test_many_micro_batches_are_compacted_and_leave_no_scratch_tables(
    spark, tmp_path, out, products
):
    source = LandingFolder(spark, tmp_path, "demand_orders")
    for batch_id in range(50):
        source.deliver(
            *((str(batch_id), day(1), sku, 1, 0, day(2), None, None) for sku in "AX")
        )
    scratch_dir = Folder(spark, scratch_path(spark, "probe").rpartition("/")[0])
    initial_count = len(scratch_dir.entries())
    stream = runtime.read_stream(
        spark, str(source.folder), "demand_orders", files_per_batch=1
    )
    orders.follow_order_quality(stream, products, out).awaitTermination()

    store = TableStore(spark, out)
    assert by_key(orders.order_verdicts(spark, out), "verdict", "records") == {
        "accepted": 50,
        "unknown_sku": 50,
    }
    assert [len(store.paths(name)) for name in store] == [8, 8] and len(
        scratch_dir.entries()
    ) == initial_count + 1

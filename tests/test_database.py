"""Tests for the finance database: catalog tables and views, shuffle-free joins, and selective rewrites on delete."""

from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.finance import receivables
from tallyworks.finance.views import create_report_views
from tallyworks.plans.finance_database import (
    build_database,
    compute_control_totals,
    load_feeds,
    withdraw_orders,
)
from tallyworks.session import derived_session
from tallyworks.sources import database as database_module
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.database import Database, Layout, choose_bucket_count
from tallyworks.sources.errors import SourceError
from tallyworks.sources.schemas import FINANCE_SCHEMAS
from tallyworks.sources.tables import open_tables
from tests.support import JOB_FAILURE, assert_same_rows, make_df, plan_of, tuples

REPORTS = {
    "monthly_financial_summary": "management_summary",
    "product_performance": "product_performance",
    "cash_flow_summary": "monthly_cash_flow",
    "receivables_aging": "receivables_aging",
}


@pytest.fixture
def database(wide_spark, tmp_path):
    return Database(wide_spark, f"books_{uuid4().hex}", str(tmp_path / "owner's books"))


def write_feeds(tables, feed_dir):
    for name in FINANCE_SCHEMAS:
        write_csv(tables[name], f"{feed_dir}/{name}.csv", line_end="\r\n")
    return str(feed_dir)


def get_file_mtimes(df):
    return {
        path: path.stat().st_mtime_ns
        for path in (Path(unquote(urlparse(url).path)) for url in df.inputFiles())
    }


def keys(spark, *values):
    return make_df(spark, "k bigint", zip(values))


@pytest.mark.parametrize("folder", ["small_dir", "messy_dir", "empty_dir"])
def test_views_reflect_table_changes_across_sessions(
    spark, request, database, tmp_path, folder
):
    tables, reader_session = dict(
        open_tables(spark, request.getfixturevalue(folder))
    ), derived_session(spark, {})
    load_feeds(database, write_feeds(tables, tmp_path / "feeds"))
    reader_session.sql(f"USE {database.name}")
    assert (
        reader_session.table("sales_orders").count() == tables["sales_orders"].count()
    )
    assert set(database) == {*FINANCE_SCHEMAS, *REPORTS}

    delete_predicate = "pmod(hash(order_id), 5) = 0"
    withdraw_orders(
        database,
        database["sales_orders"]
        .filter(f"{delete_predicate} OR order_id IS NULL")
        .select("order_id"),
    )
    withdrawn_ids_df = (
        tables["sales_orders"].filter(delete_predicate).select("order_id")
    )
    tables |= {
        name: tables[name].join(withdrawn_ids_df, "order_id", "anti")
        for name in ("sales_orders", "cash_receipts")
    }
    expected = create_report_views(tables)
    for view, report in REPORTS.items():
        assert reader_session.table(view).columns == expected[report].columns
        assert_same_rows(reader_session.sql(f"SELECT * FROM {view}"), expected[report])


def test_open_session_sees_reload_after_feeds_grow(
    spark, small_dir, database, tmp_path, monkeypatch
):
    tables = open_tables(spark, small_dir)
    reader_session = derived_session(spark, {})
    query = (
        f"SELECT order_id, count(*) FROM {database.name}.sales_orders GROUP BY order_id"
    )
    load_feeds(
        database,
        write_feeds(
            {name: tables[name].limit(1) for name in FINANCE_SCHEMAS},
            tmp_path / "first",
        ),
    )
    assert reader_session.sql(query).count() == 1
    monkeypatch.setattr(database_module, "MIN_BUCKETS", 64)
    load_feeds(database, write_feeds(tables, tmp_path / "second"))
    assert_same_rows(
        reader_session.sql(query), tables["sales_orders"].groupBy("order_id").count()
    )


def test_sales_and_receipts_join_on_order_id_without_shuffle(
    spark, small_dir, database, tmp_path
):
    tables = open_tables(spark, small_dir)
    load_feeds(database, write_feeds(tables, tmp_path / "feeds"))
    ((min_order_id,),) = tuples(tables["sales_orders"].agg(F.min("order_id")))
    withdraw_orders(database, make_df(spark, "id string", [(min_order_id,)]))

    balances_df = receivables.reconcile_orders(
        database["sales_orders"], database["cash_receipts"]
    )
    for plan in map(plan_of, (balances_df, database["receivables_aging"])):
        assert "Join" in plan and "Exchange" not in plan
    unbucketed_df = receivables.reconcile_orders(
        tables["sales_orders"], tables["cash_receipts"]
    )
    assert_same_rows(
        balances_df, unbucketed_df.filter(~col("order_id").eqNullSafe(min_order_id))
    )


def test_build_database_on_mount_is_idempotent(spark, small_dir, mounted):
    tables = open_tables(spark, small_dir)
    db_name = f"books_{uuid4().hex}"
    feed_dir = write_feeds(tables, f"{mounted}/feeds")
    withdrawn_ids_df = (
        tables["sales_orders"].filter("year(order_date) = 2025").select("order_id")
    )
    first_totals, second_totals = (
        tuples(
            build_database(spark, feed_dir, db_name, withdrawn_ids_df, f"{mounted}/db")
        )
        for _ in range(2)
    )
    assert first_totals == second_totals and len(first_totals) == 14
    row_counts = {(stage, table): count for stage, table, _, count, _ in first_totals}
    assert (
        row_counts["corrected", "sales_orders"]
        < row_counts["loaded", "sales_orders"]
        == tables["sales_orders"].count()
    )
    assert [row[1:] for row in first_totals[7:]] == tuples(
        compute_control_totals(Database(spark, db_name))
    )


def test_delete_rewrites_only_files_with_matching_keys(spark, database):
    df = spark.range(400).selectExpr(
        "nullif(id % 200, 0) AS k", "id DIV 200 + id DIV 399 AS year"
    )
    database.replace_tables({"t": (df, Layout("k", 4, col("year")))})
    mtimes_before = get_file_mtimes(database["t"])
    assert (
        len(mtimes_before) == 9
        and database.delete_keys("t", keys(spark, 199, 199, 500, None)) == 2
    )

    mtimes_after = get_file_mtimes(database["t"])
    assert (
        len(mtimes_before.items() & mtimes_after.items()) == 7
        and len(mtimes_after) == 8
    )
    assert_same_rows(database["t"], df.filter("k IS NULL OR k <> 199"))
    assert (
        all(path.exists() for path in mtimes_before)
        and len(database.unused_folders("t")) == 2
    )
    assert (
        database.delete_keys("t", keys(spark, 199)) == 0
        and get_file_mtimes(database["t"]) == mtimes_after
    )


def test_interrupted_load_or_delete_can_be_retried(spark, database, monkeypatch):
    df = spark.range(100).toDF("k")
    layout = Layout("k", 4)
    database.replace_tables({"a": (df, layout), "b": (df, layout)})
    with pytest.raises(JOB_FAILURE):
        database.replace_tables(
            {
                "a": (df.limit(1), layout),
                "b": (df.selectExpr("1 DIV (k - 5) AS k"), layout),
            }
        )
    assert {name: table.count() for name, table in database.items()} == {
        "a": 100,
        "b": 100,
    }

    original_sql = database.spark.sql
    swap_statements = []

    def interrupt_after_first_swap(statement):
        swap_statements.extend([statement] * ("SET LOCATION" in statement))
        if len(swap_statements) > 1:
            raise KeyboardInterrupt
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(database.spark, "sql", interrupt_after_first_swap)
        database.delete_keys("a", keys(spark, *range(50)))
    assert 50 < database["a"].count() < 100
    assert_same_rows(database["a"].filter("k >= 50"), df.filter("k >= 50"))
    database.delete_keys("a", keys(spark, *range(50)))
    assert_same_rows(database["a"], df.filter("k >= 50"))


def test_skewed_key_is_written_and_aggregated_by_multiple_tasks(
    wide_spark, database, monkeypatch
):
    monkeypatch.setattr(database_module, "SEGMENT_BYTES", 100_000)
    monkeypatch.setattr(database_module, "MAX_UNEVEN_BUCKET_ROWS", 1000)
    skewed_df = wide_spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS noise"
    )
    database.replace_tables(
        {
            "t": (skewed_df, Layout("k", 16)),
            "even": (skewed_df.filter("k > 0"), Layout("k", 16)),
        }
    )
    plans = {
        name: plan_of(table.groupBy("k").count()) for name, table in database.items()
    }
    assert (
        "Bucketed: true" in plans["even"]
        and "Bucketed: true" not in plans["t"]
        and "partial_count" in plans["t"]
    )
    assert (
        database.delete_keys("t", keys(wide_spark, 0)) > 1
        and database["t"].count() == 60_000
    )


def test_replace_tables_rejects_managed_table(spark, database):
    spark.range(3).write.saveAsTable(database.qualified("t"))
    with pytest.raises(SourceError, match="no external table"):
        database.replace_tables({"t": (spark.range(1), Layout("id", 2))})
    assert database["t"].count() == 3


def test_bucket_count_scales_with_input_size():
    assert [
        choose_bucket_count(gigabytes << 30) for gigabytes in (0, 8, 9, 1000, 10**5)
    ] == [8, 8, 16, 1024, 65_536]

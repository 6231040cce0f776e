"""Tests for CSV I/O, the table store, source validation and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyworks.session import companion_session, derived_session, temporary_settings
from tallyworks.sources.csv_files import read_csv, read_csv_inferred, write_csv
from tallyworks.sources.errors import SourceError
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)
from tallyworks.sources.store import PARTITION, Batch, TableStore
from tallyworks.sources.tables import load_sources, open_tables
from tests.support import JOB_FAILURE, assert_same_rows, day, make_df, plan_of, tuples


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_values(spark, tmp_path, line_end):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b',
        "a,b",
        "\\",
        '\\"',
        "#x",
        "null",
        "é\U0001f600",
        "x" * 50_000,
    ]
    texts += ["a\nb", "a\r\nb", "a\rb", "\n", "\r", "\t", "\ufeffa"]
    df = make_df(
        spark,
        "first string, day date, amount decimal(18,2), last string",
        [(text, day(1), "-0.50", text) for text in texts] + [(None, None, None, None)],
    )
    write_csv(df, str(tmp_path / "feed"), line_end=line_end)
    assert_same_rows(read_csv(spark, str(tmp_path / "feed"), df.schema), df)


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a,c\n1,2\n", "a\n1\n", "a,b\n1,two\n", "a,b\n1,2,3\n"]
)
def test_read_csv_fails_on_header_mismatch_or_malformed_record(
    spark, tmp_path, content
):
    # These feeds are synthetic and intentionally malformed.
    (tmp_path / "feed.csv").write_text(content)
    with pytest.raises(JOB_FAILURE):
        read_csv(
            spark, str(tmp_path / "feed.csv"), make_df(spark, "a int, b int", []).schema
        ).collect()


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_strips_byte_order_mark_from_header(spark, tmp_path, line_breaks):
    (tmp_path / "feed.csv").write_text("a,b\r\n1,2\r\n", encoding="utf-8-sig")
    schema = make_df(spark, "a int, b int", []).schema
    assert tuples(
        read_csv(spark, str(tmp_path / "feed.csv"), schema, line_breaks=line_breaks)
    ) == [(1, 2)]


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_quoted_line_breaks_are_preserved_on_read_and_write(spark, tmp_path, line_end):
    content = line_end.join(
        [b"n,text", b'1,"a\r\nb"', b'2,"a\nb"', b'3,"a\rb"', b'4,""', b"5,", b""]
    )
    df = make_df(
        spark,
        "n int, text string",
        [(1, "a\r\nb"), (2, "a\nb"), (3, "a\rb"), (4, ""), (5, None)],
    )
    (tmp_path / "feed.csv").write_bytes(content)
    assert_same_rows(read_csv(spark, str(tmp_path / "feed.csv"), df.schema), df)
    write_csv(df.coalesce(1), str(tmp_path / "written"), line_end=line_end.decode())
    assert [part.read_bytes() for part in (tmp_path / "written").glob("part-*")] == [
        content
    ]


@pytest.mark.parametrize("stray_quote_at, tasks", [(None, 25), (600, 15)])
def test_large_multiline_csv_is_split_across_partitions(
    spark, tmp_path, stray_quote_at, tasks
):
    texts = ["plain", '\r\n7,"looks like a record"\r\n' * 9, '"', "\n" * 5000, "é,\n"]
    rows = [(i, texts[i % 5 if i % 100 == 3 else i % 3]) for i in range(1000)]
    lines = [f'{i},"{text.replace('"', '""')}"' for i, text in rows]
    if stray_quote_at:
        rows[stray_quote_at], lines[stray_quote_at] = (0, '5" nail'), '0,5" nail'
    (tmp_path / "feed.csv").write_bytes(
        "\r\n".join(['"n","text"', *lines]).encode("utf-8-sig")
    )

    session = derived_session(spark, {"spark.sql.files.maxPartitionBytes": "4000"})
    feed_df = read_csv(
        session,
        str(tmp_path / "feed.csv"),
        make_df(spark, "n int, text string", []).schema,
    )
    assert_same_rows(feed_df, rows)
    assert feed_df.select(spark_partition_id()).distinct().count() > tasks
    with pytest.raises(JOB_FAILURE, match="has the columns"):
        read_csv(
            session,
            str(tmp_path / "feed.csv"),
            make_df(spark, "n int, Text string", []).schema,
        ).collect()


def test_schema_is_inferred_for_undeclared_files(spark, tmp_path):
    (tmp_path / "people.csv").write_text("name,age,born\nAl,NA,2001-02-03\nBo,7,NA\n")
    inferred_df = read_csv_inferred(spark, str(tmp_path / "people.csv"), missing="NA")
    assert inferred_df.dtypes == [("name", "string"), ("age", "int"), ("born", "date")]
    assert list(open_tables(spark, tmp_path)) == ["people"]
    assert open_tables(spark, tmp_path)["people"].dtypes == inferred_df.dtypes


def test_sources_must_exist_be_non_empty_and_match_schema(spark, tmp_path):
    schemas = {"cash_receipts": SCHEMAS["cash_receipts"]}
    valid_df = make_df(spark, "cash_receipts", [{"receipt_id": "R1"}])
    for i, df in enumerate(
        [valid_df, valid_df.limit(0), valid_df.select(valid_df.columns[::-1])]
    ):
        df.write.parquet(f"{tmp_path}/{i}/cash_receipts.parquet")
    assert_same_rows(
        load_sources(spark, f"{tmp_path}/0", schemas)["cash_receipts"], valid_df
    )
    for i, error_message in enumerate(
        ["has no rows", "has the columns", "is missing"], start=1
    ):
        with pytest.raises(SourceError, match=error_message):
            load_sources(spark, f"{tmp_path}/{i}", schemas)


def test_csv_source_resolves_by_short_name_and_is_materialized_as_parquet(
    spark, tmp_path
):
    orders_df = make_df(
        spark, "demand_orders", [{"order_id": "O1", "order_date": day(1)}]
    )
    write_csv(orders_df, str(tmp_path / "orders.csv"))
    (loaded_df,) = load_sources(
        spark, str(tmp_path), {"demand_orders": orders_df.schema}
    ).values()
    assert_same_rows(loaded_df, orders_df)
    assert all(path.endswith(".parquet") for path in loaded_df.inputFiles())


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.write(replace={"a": spark.range(2), "b": spark.range(3)})
    with pytest.raises(JOB_FAILURE):
        store.write(
            replace={
                "a": spark.range(9),
                "b": spark.range(9).selectExpr("1 DIV (id - 5) AS id"),
            }
        )
    reopened = open_tables(spark, tmp_path)
    assert {name: df.count() for name, df in reopened.items()} == {"a": 2, "b": 3}
    assert reopened.unused_folders() and not set(reopened.unused_folders()) & set(
        reopened.paths("a")
    )


def test_batch_append_is_idempotent_and_conforms_to_table_schema(spark, tmp_path):
    TableStore(spark, tmp_path).write(
        replace={"t": make_df(spark, "a bigint, b string", [(1, "x")])}
    )
    for batch_id in (0, 1, 1, 0):
        batch_df = make_df(spark, "b string, a int", [("y", batch_id)])
        TableStore(spark, tmp_path).write(
            append={"t": batch_df}, batch=Batch("feed", batch_id)
        )
    assert_same_rows(TableStore(spark, tmp_path)["t"], [(1, "x"), (0, "y"), (1, "y")])
    with pytest.raises(ValueError, match="columns"):
        TableStore(spark, tmp_path).write(append={"t": spark.range(1)})


def test_patch_overwrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    schema = f"n int, {PARTITION} string"
    store.write(patch={"t": make_df(spark, schema, [(1, "a"), (2, "b")])})
    original_files = store.partitions("t", ["a"]).inputFiles()
    store.write(patch={"t": make_df(spark, schema, [(3, "b"), (4, "c")])})
    assert sorted(tuples(store["t"])) == [(1,), (3,), (4,)]
    assert store.partitions("t", ["a"]).inputFiles() == original_files
    assert store.partitions("t", ["z"]).isEmpty()


def test_stale_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    stale_writer = TableStore(spark, tmp_path)
    first_writer.write(replace={"t": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.write(replace={"t": spark.range(2)})
    assert TableStore(spark, tmp_path)["t"].count() == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    df = materialize(spark.range(3))
    assert df.count() == 3 and all(
        Path(checkpoint_dir).name in path for path in df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_stored_table_supports_predicate_pushdown_and_column_pruning(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.write(replace={"t": spark.range(9).withColumn("wide", lit("x"))})
    plan = plan_of(store["t"].filter("id = 4").select("id"))
    assert "EqualTo(id,4)" in plan and "ReadSchema: struct<id:bigint>" in plan


def test_temporary_settings_restore_session_config_on_error(spark):
    session = derived_session(spark, {})
    original_conf = session.conf.getAll
    with pytest.raises(KeyError), temporary_settings(
        session, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}
    ):
        raise KeyError(session.conf.get("made.up"))
    assert session.conf.getAll == original_conf


def test_companion_session_is_reused_and_syncs_parent_config(spark):
    parent = derived_session(spark, {"made.up": "1"})
    companion = companion_session(parent, {"spark.sql.shuffle.partitions": "3"})
    assert (
        companion.conf.get("made.up"),
        companion.conf.get("spark.sql.shuffle.partitions"),
    ) == ("1", "3")
    parent.conf.unset("made.up")
    assert (
        companion_session(parent, {}) is companion
        and companion.conf.getAll == parent.conf.getAll
    )


def test_read_csv_fails_on_unclosed_quote_instead_of_dropping_records(spark, tmp_path):
    # This feed is synthetic and intentionally malformed.
    (tmp_path / "feed.csv").write_text('a,b\n1,"open\n2,lost\n')
    with pytest.raises(JOB_FAILURE, match="never closed"):
        read_csv(
            spark,
            str(tmp_path / "feed.csv"),
            make_df(spark, "a int, b string", []).schema,
        ).collect()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope(spark):
        outer_df = materialize(spark.range(3))
        with pytest.raises(KeyError), scratch_scope(spark):
            inner_df = materialize(spark.range(4))
            raise KeyError
        assert outer_df.count() == 3
    exists = [
        Path(df.inputFiles()[0].removeprefix("file:")).exists()
        for df in (unscoped_df, outer_df, inner_df)
    ]
    assert exists == [True, False, False]

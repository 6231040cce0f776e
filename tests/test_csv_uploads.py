"""Tests for CSV uploads: loading, type inference, layout detection, relationships and ad hoc SQL.

The malformed test files are synthetic and intentionally corrupted.
"""

import csv
import io
import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyworks.session import derived_session
from tallyworks.sources.store import TableStore
from tallyworks.uploads import (
    dialects,
    duckdb_sql,
    key_evidence,
    queries,
    relationships,
    sql_console,
)
from tallyworks.uploads.csv_tables import (
    PROBLEMS_FOLDER,
    UploadedTables,
    load_csv_uploads,
    table_name,
)
from tallyworks.uploads.files import open_uploads
from tallyworks.uploads.relationships import Relationship
from tests.support import (
    UPLOAD_SCHEMA,
    assert_same_rows,
    by_key,
    make_df,
    sql_rows,
    tuples,
    make_uploads_df,
    write_parquet,
)
from tests.test_workbooks import COUNTS_SHEET_XML, build_workbook

SAMPLE_TABLES = {
    "customers.csv": "customers",
    "stores.csv": "stores",
    "2024 sales.csv": "t_2024_sales",
    "returns (final).csv": "returns_final",
    "returns final.csv": "returns_final",
    "_Price-List_.CSV": "price_list",
    "在庫.csv": "table",
}


@pytest.fixture(scope="module")
def sample_files(medium_dir):
    """Return the (header, records) of each sample upload, grouped by table, skipping empty and superseded files."""
    files = sql_rows(
        "SELECT folder, file_name, content FROM uploaded_files ORDER BY file_name, file_id",
        medium_dir,
    )
    latest = {
        (folder, SAMPLE_TABLES[name]): content
        for folder, name, content in files
        if name in SAMPLE_TABLES
    }
    files_by_table = defaultdict(list)
    for (_, table), content in latest.items():
        if rows := [
            row
            for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
            if row
        ]:
            files_by_table[table].append((rows[0], rows[1:]))
    return files_by_table


def column_values(files, name):
    """Return a column's values from the valid records, with None for empty or missing fields."""
    rows = (
        dict(zip(header, row))
        for header, records in files
        for row in records
        if len(row) == len(header)
    )
    return [row.get(name) or None for row in rows]


def column_names(files):
    return {name for header, _ in files for name in header}


def infer_type(values):
    parsers = {
        "boolean": lambda text: ["true", "false"].index(text.lower()),
        "bigint": int,
        "double": float,
    }
    for dtype, parse in (parsers | {"date": date.fromisoformat}).items():
        try:
            if [parse(value) for value in values if value]:
                return dtype
        except ValueError:
            continue
    return "string"


def test_sample_load_matches_sequential_read(spark, medium_dir, sample_files, tmp_path):
    summary_df = queries.csv_folder_load(spark, medium_dir, str(tmp_path))
    row_counts = {
        table: len(column_values(files, "")) for table, files in sample_files.items()
    }
    assert_same_rows(
        summary_df,
        [
            (
                table,
                len(files),
                len(column_names(files)),
                row_counts[table],
                sum(len(rows) for _, rows in files) - row_counts[table],
            )
            for table, files in sample_files.items()
        ],
    )
    assert {
        table: df.count() for table, df in TableStore(spark, tmp_path).items()
    } == row_counts
    rejected_df = queries.csv_load_problems(spark, medium_dir).filter(
        "record_no IS NOT NULL"
    )
    assert rejected_df.count() == sum(
        by_key(summary_df, "table_name", "rejected_rows").values()
    )


def test_sample_type_inference_matches_python_reference(
    spark, medium_dir, sample_files
):
    values_by_column = {
        (table, name): column_values(files, name)
        for table, files in sample_files.items()
        for name in column_names(files)
    }
    assert_same_rows(
        queries.csv_type_inference(spark, medium_dir),
        [
            (*column, infer_type(values), sum(map(bool, values)), values.count(None))
            for column, values in values_by_column.items()
        ],
    )


def test_sample_view_row_counts_match_predictions(spark, medium_dir, sample_files):
    views = queries.upload_relationship_views(spark, medium_dir).collect()
    assert (
        len({view.view_name for view in views}) == len(views)
        and len({view.reason for view in views}) == 3
    )
    for view in views:
        join_keys = Relationship(*view[:4]).ends
        source_counts, target_counts = (
            Counter(filter(None, column_values(sample_files[table], name)))
            for table, name in join_keys
        )
        assert view.view_name.startswith(
            f"view_{view.source_table}_{view.target_table}"
        )
        assert view.joined_rows == sum(
            source_counts[value] * target_counts[value] for value in source_counts
        )
    largest_view = max(views, key=lambda view: view.joined_rows)
    assert spark.table(largest_view.view_name).count() == largest_view.joined_rows


def test_sample_foreign_keys_rank_first(spark, medium_dir):
    ranking = tuples(queries.upload_relationship_ranking(spark, medium_dir))
    likely_keys = {
        (parent, *sorted([source, target]))
        for _, source, _, target, *_, parent, score in ranking
        if score > 0.8
    }
    assert likely_keys == {
        ("customers", "customer_id", "id"),
        ("stores", "id", "store_id"),
        ("t_2024_sales", "id", "sale_id"),
        ("price_list", "article", "article"),
    }
    assert [row[-1] for row in ranking] == sorted(
        (row[-1] for row in ranking), reverse=True
    )


def test_table_names_are_derived_from_file_names(spark):
    expected = SAMPLE_TABLES | {
        ".csv": "table",
        "a.csv.CSV": "a_csv",
        "__1__x__.csv": "t_1__x",
        "Ünï.csv": "n",
    }
    files_df = make_df(spark, "name string", [(name,) for name in expected])
    assert (
        by_key(files_df.withColumn("t", table_name(col("name"))), "name", "t")
        == expected
    )


def test_load_reports_invalid_files_and_records_and_unions_valid_rows(spark, tmp_path):
    uploads_df = make_uploads_df(
        spark,
        (
            "a",
            "t.csv",
            b'\xef\xbb\xbfid,Note,note\r\n\r\n1,"x\r\ny",""\r\n2\r\n3,a,b,c\r\n',
        ),
        ("a", "T.csv", b"id\n9\n"),
        ("b", "t.csv", b"a.`b,id\n7,4\n7,4\n"),
        ("c", "t.csv", b"id\n"),
        ("d", "t.csv", b"\n\n"),
        ("e", "t.csv", b"id\n5\n\xff\n"),
        ("f", "t.csv", b'id\n5\n"open\n'),
        ("g", "t.csv", b"id,\n5,6\n"),
        ("h", "u.csv", b"id,id\n5,6\n"),
        ("i", "t.txt", b"id\n5\n"),
    )
    load_csv_uploads(uploads_df, str(tmp_path))
    assert tuples(load_csv_uploads(uploads_df, str(tmp_path)).summary()) == [
        ("t", 3, 4, 3, 2)
    ]
    unioned_df = spark.sql("SELECT id, Note, note_2, `a.``b` FROM t")
    assert_same_rows(
        unioned_df, [(1, "x\r\ny", None, None), (4, None, None, 7), (4, None, None, 7)]
    )
    assert_same_rows(
        TableStore(spark, tmp_path / PROBLEMS_FOLDER)["problems"].select(
            "file_id", "record_no", "problem"
        ),
        [
            (0, 2, "too few fields"),
            (0, 3, "too many fields"),
            (1, None, "replaced by another file"),
        ]
        + [(4, None, "empty file"), (5, None, "not UTF-8"), (6, None, "bad quoting")]
        + [(7, None, "empty column name"), (8, None, "repeated column name")],
    )


def test_one_incompatible_value_in_any_file_widens_column_type(spark):
    columns = {
        "flag": ("TRUE", "false", "boolean"),
        "whole": ("+007", "-9223372036854775808", "bigint"),
        "huge": ("1", "9223372036854775808", "double"),
        "padded": ("1", " 2", "string"),
        "endless": ("1.5", "1e999", "string"),
        "day": ("2024-02-29", "", "date"),
        "no_day": ("2024-02-29", "2023-02-29", "string"),
        "unfilled": ("", "", "string"),
    }
    *records, _ = zip(*columns.values())
    files = [
        (folder, "t.csv", f"{','.join(columns)}\n{','.join(row)}".encode())
        for folder, row in zip("ab", records)
    ]
    tables = UploadedTables(make_uploads_df(spark, *files))
    assert tables.typed("t").dtypes == [
        (name, dtype) for name, (*_, dtype) in columns.items()
    ]
    assert_same_rows(
        tables.typed("t").select("flag", "whole"), [(True, 7), (False, -(2**63))]
    )


def test_approved_views_join_on_raw_string_values(spark):
    files = [
        ("f", "buyers.csv", b"id,region\n7,N\n8,N\n"),
        ("f", "deals.csv", b"id,buyer_id,region\n1,007,N\n2,8,S\n3,,S\n"),
    ]
    tables = UploadedTables(make_uploads_df(spark, *files))
    views = relationships.create_upload_views(
        tables, lambda candidate: candidate.reason != relationships.SAME_NAME
    )
    assert views == {
        Relationship(
            "buyers", "id", "deals", "buyer_id"
        ): "view_buyers_deals_on_id_buyer_id"
    }
    joined_df = spark.table(*views.values())
    assert joined_df.columns == ["id", "region", "id_deals", "buyer_id", "region_deals"]
    assert tuples(joined_df) == [(8, "N", 2, 8, "S")]
    assert not spark.catalog.tableExists("view_buyers_deals_on_region_region")


@pytest.mark.parametrize(
    "query",
    [queries.csv_folder_load, queries.upload_relationship_views, queries.adhoc_sql],
)
def test_empty_uploads_table_returns_no_rows(spark, tmp_path, query):
    write_parquet(tmp_path / "uploaded_files.parquet", UPLOAD_SCHEMA, [])
    assert query(spark, str(tmp_path)).isEmpty()


def test_join_cardinality_is_computed_without_materializing_join(spark):
    single_key_df = spark.range(2_000_000).selectExpr("'x' AS key")
    profile_df = key_evidence.profile_relationships(
        spark,
        {"a": single_key_df, "b": single_key_df},
        [Relationship("a", "key", "b", "key")],
    )
    assert tuples(profile_df, "joined_rows", "source_unique", "target_containment") == [
        (4 * 10**12, False, 1.0)
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir", "empty_dir"])
def test_approx_key_overlap_is_close_to_exact_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimates = {
        row[:3]: row[3:] for row in tuples(queries.approx_key_overlap(spark, data_dir))
    }
    exact = {
        row[:3]: row[3:6] for row in sql_rows(duckdb_sql.JOIN_KEY_EVIDENCE, data_dir)
    }
    assert estimates.keys() == exact.keys()
    for key, (source_count, target_count, shared_count) in exact.items():
        union_count = source_count + target_count - shared_count
        assert estimates[key] == (
            pytest.approx(union_count, rel=0.05),
            pytest.approx(shared_count / max(union_count, 1), abs=0.1),
        )


def test_files_are_parsed_with_detected_layouts(spark):
    table = [
        ["name", "born", "score"],
        ["Ng; A, 'B' | \"C\"", date(2001, 2, 3), "1,5"],
        ["Zoë", date(1999, 12, 31), "7"],
    ]
    layouts = [
        ("utf-8", ",", '"', True, "yyyy-MM-dd", "%Y-%m-%d"),
        ("cp1252", ";", '"', True, "d.M.yyyy", "%d.%m.%Y"),
        ("utf-16", "\t", "'", False, "M/d/yyyy", "%m/%d/%Y"),
        ("utf-8", "|", "'", False, "d/M/yyyy", "%d/%m/%Y"),
    ]
    files = []
    for encoding, delimiter, quote, has_header, _, date_pattern in layouts:
        buffer = io.StringIO()
        rows = [
            [
                f"{cell:{date_pattern}}" if isinstance(cell, date) else cell
                for cell in row
            ]
            for row in table
        ]
        csv.writer(buffer, delimiter=delimiter, quotechar=quote).writerows(
            rows if has_header else rows[1:]
        )
        files.append(("f", "export.dat", buffer.getvalue().encode(encoding)))
    uploads_df = make_uploads_df(spark, *files)

    layouts_df = dialects.detect_layouts(uploads_df).orderBy("file_id")
    actual = tuples(
        layouts_df, "encoding", "delimiter", "quote", "has_header", "date_format"
    )
    assert actual == [layout[:5] for layout in layouts]
    assert_same_rows(
        [
            (*cell_key, parsed or value)
            for *cell_key, value, parsed, _ in tuples(dialects.read_cells(uploads_df))
        ],
        [
            (
                file_id,
                row_no,
                column_no,
                table[0][column_no - 1] if layout[3] else f"column_{column_no}",
                cell,
            )
            for file_id, layout in enumerate(layouts)
            for row_no, row in enumerate(table[1:], start=1)
            for column_no, cell in enumerate(row, start=1)
        ],
    )


def test_irregular_files_report_status_without_failing(spark):
    expected = {
        b"": ("empty", None, 0, 0),
        b"PK\x03\x04\x00\x00": ("binary", None, 0, 0),
        b"Handed over on Monday.\n": ("single_column", 1, 0, 0),
        b'a,b\n"x\\"y,z",2\n': ("delimited", 2, 1, 0),
        b'a;b\n"open;2\n3;4\n5\n': ("delimited", 2, 3, 1),
    }
    layouts_df = dialects.detect_layouts(
        make_uploads_df(spark, *(("f", "x", content) for content in expected))
    )
    actual = tuples(
        layouts_df.orderBy("file_id"),
        "status",
        "column_count",
        "row_count",
        "ragged_rows",
    )
    assert actual == list(expected.values())


def test_sql_script_exports_results_and_continues_after_errors(
    spark, small_dir, tmp_path
):
    statements = {
        "view": "CREATE OR REPLACE TEMP VIEW buyers AS SELECT * FROM view_customers_t_2024_sales_on_id_customer_id",
        "typo": "SELEKT 1",
        "unknown": "SELECT * FROM nowhere",
        "crash": "SELECT 1 DIV (id - id) FROM customers",
        "awkward": "SELECT id = customer_id AS same, true AS same, array(1) AS list FROM buyers GROUP BY ALL",
    }
    results_df = queries.adhoc_sql(
        spark, small_dir, statements, output_dir=str(tmp_path)
    )
    assert [*by_key(results_df, "name", "status").values()] == [
        "done",
        "failed",
        "failed",
        "failed",
        "exported",
    ]
    assert "DIVIDE_BY_ZERO" in by_key(results_df, "name", "error")["crash"]
    exports = TableStore(spark, tmp_path)
    assert list(exports) == ["awkward"] and tuples(exports["awkward"]) == [
        (True, True, "[1]")
    ]
    assert (
        sql_console.run_statement(
            exports, "few", "SELECT * FROM customers LIMIT :n", {"n": 2}
        ).row_count
        == 2
    )


def test_invalid_statement_name_fails_only_that_statement(spark, tmp_path):
    results_df = sql_console.run_script(
        TableStore(spark, tmp_path), {"my query": "SELECT 1", "next": "SELECT 2"}
    )
    assert by_key(results_df, "name", "status") == {
        "my query": "failed",
        "next": "exported",
    }


def test_layout_detection_edge_cases(spark):
    # These exports are synthetic, and the first is intentionally malformed.
    contents = [
        b'name,qty\n"Ng, A",1\n"open,2\n"Li, B",3\n',
        b"due,sent,either\n01/13/2024,13/01/2024,02/03/2024\n01/14/2024,,04/05/2024\n",
        b"region,2023,2024\nnorth,17,1999\nsouth,4,80\neast,5,3\n",
        b"1,5;2,5\n3,25;4,0\n",
        b"name|born\nAl|02/03/2024\n",
    ]
    uploads_df = make_uploads_df(spark, *(("f", "x", content) for content in contents))
    layouts_df = dialects.detect_layouts(uploads_df).orderBy("file_id")
    assert tuples(
        layouts_df,
        "delimiter",
        "quote",
        "column_count",
        "has_header",
        "badly_quoted_rows",
        "doubts",
    ) == [
        (",", '"', 2, True, 1, ""),
        (",", None, 3, True, 0, ""),
        (",", None, 3, True, 0, ""),
        (";", None, 2, False, 0, ""),
        ("|", None, 2, True, 0, "dates"),
    ]
    cells_df = dialects.read_cells(uploads_df)
    names = by_key(cells_df.filter("file_id = 0 AND column_no = 1"), "row_no", "value")
    assert names == {1: "Ng, A", 2: '"open', 3: "Li, B"}
    dates = by_key(
        cells_df.filter("file_id = 1 AND row_no = 1"), "column_name", "date_value"
    )
    assert dates == {
        "due": date(2024, 1, 13),
        "sent": date(2024, 1, 13),
        "either": date(2024, 2, 3),
    }


def test_raw_file_load_matches_uploads_table_load(spark, small_dir, tmp_path):
    for _, folder, name, content in tuples(open_uploads(spark, small_dir)):
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / name).write_bytes(content)
    summary = tuples(queries.csv_folder_load(spark, str(tmp_path)))
    assert "price_list" in [table for table, *_ in summary]
    assert_same_rows(summary, queries.csv_folder_load(spark, small_dir))


def test_hidden_and_empty_raw_files_are_not_skipped(spark, tmp_path):
    (nested_dir := tmp_path / "_new" / "50% [off] #1").mkdir(parents=True)
    for name, content in {
        "empty.csv": b"",
        ".dot.csv": b"a\n1\n",
        "_x.xlsx": build_workbook(Counts=COUNTS_SHEET_XML),
    }.items():
        (nested_dir / name).write_bytes(content)
    assert tuples(
        queries.csv_load_problems(spark, str(tmp_path)), "table_name", "problem"
    ) == [("empty", "empty file")]
    assert tuples(
        queries.csv_folder_load(spark, str(tmp_path)), "table_name", "row_count"
    ) == [("dot", 1)]
    assert tuples(
        queries.workbook_folder_ingest(spark, str(tmp_path)), "output_name"
    ) == [("_x--Counts.csv",)]


def test_join_on_low_cardinality_key_is_spread_across_partitions(wide_spark):
    session = derived_session(wide_spark, {"spark.sql.shuffle.partitions": "32"})
    records = "".join(
        f"{index},{'north' if index % 9 else 'south'}\n" for index in range(900)
    )
    files = [
        ("f", f"{name}.csv", f"{name},region\n{records}".encode())
        for name in ("buyers", "sellers")
    ]
    (view,) = relationships.create_upload_views(
        UploadedTables(make_uploads_df(session, *files))
    ).values()
    partition_sizes = [
        size
        for _, size in tuples(session.table(view).groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 800**2 + 100**2 and max(
        partition_sizes
    ) < 0.15 * sum(partition_sizes)


def test_key_unique_per_file_scores_high_despite_duplicates_across_files(spark):
    rng, files = random.Random(1), []
    for branch in map(str, range(60)):
        records = [
            f"{article},{rng.choice('NESW')}\n" for article in rng.sample(range(20), 4)
        ]
        for name, file_records in (
            ("prices.csv", records),
            ("sales.csv", rng.choices(records, k=9)),
        ):
            files.append(
                (branch, name, "".join(["article,region\n", *file_records]).encode())
            )
    tables = UploadedTables(make_uploads_df(spark, *files))
    profile_df = key_evidence.profile_relationships(
        spark, tables.texts, relationships.propose_relationships(tables.schemas)
    )
    scored_df = key_evidence.with_key_score(
        profile_df, tables.uniqueness_within_files(["article", "region"])
    )
    scores = by_key(scored_df, "source_column", "key_score")
    assert scores["article"] > 0.9 and scores["region"] < 0.2

"""Tests for partner exports: header detection using sibling files, and loading into typed tables.

The inline exports are synthetic, and some are intentionally malformed.
"""

import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from tallyworks.sources.store import TableStore
from tallyworks.uploads import dialects, queries
from tallyworks.uploads.csv_tables import PROBLEMS_FOLDER
from tallyworks.uploads.delimited import split_unknown
from tallyworks.uploads.partner_tables import load_partner_exports
from tests.support import (
    assert_same_rows,
    by_key,
    data_folder,
    sql_rows,
    tuples,
    make_uploads_df,
)

SAMPLE_HEADERS = {
    "contacts": ["firm", "région", "remark"],
    "yearly_totals": ["region", "2023", "2024"],
    "readings": ["inlet", "outlet"],
    "deliveries": [
        "delivery_no",
        "carrier",
        "shipped_on",
        "received_on",
        "weight, kg",
        "note",
    ],
    "remittances": ["paid_on", "payer", "memo", "amount"],
}


def sample_exports(data_dir):
    """Return the table name and parsed records of each multi-column export, keyed by file ID."""
    files = sql_rows("SELECT file_id, file_name, content FROM partner_files", data_dir)
    parsed = (
        (file_id, name.rpartition(".")[0], list(split_unknown(content)))
        for file_id, name, content in files
    )
    return {
        file_id: (stem.replace(" ", "_"), [record[-2:] for record in records])
        for file_id, stem, records in parsed
        if (records[0][4] or 0) > 1
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_header_detection_is_correct_for_sample_exports(spark, scale):
    exports = sample_exports(data_folder(scale))
    expected = {
        file_id: records[0][0] == SAMPLE_HEADERS[table]
        for file_id, (table, records) in exports.items()
    }
    layouts_df = queries.partner_file_layouts(spark, data_folder(scale)).filter(
        "status = 'delimited'"
    )
    assert by_key(layouts_df, "file_id", "has_header") == expected
    assert layouts_df.filter("doubts LIKE '%header%'").isEmpty() and not expected[7]


def test_headerless_text_only_file_keeps_first_record(spark, small_dir):
    cells_df = (
        queries.partner_file_cells(spark, small_dir)
        .filter("file_id = 7 AND row_no = 1")
        .orderBy("column_no")
    )
    first_record, _ = sample_exports(small_dir)[7][1][0]
    assert tuples(cells_df, "value", "doubts") == [
        (value, "") for value in first_record
    ]


def test_header_heuristics_for_text_only_files(wide_spark):
    expected = {
        ("staff.csv", b"name,team\nAl,red\nBo,blue\n"): (True, ""),
        ("Staff.txt", b"name;team\nCy;green\nname;team\nDi;pink\n"): (True, ""),
        ("staff.csv", b"Ed,blue\nFlo,grey\n"): (False, ""),
        ("staff.csv", b"Gus,teal\nHal,plum\n"): (False, "header"),
        ("staff.csv", b"name,squad\nIda,gold\n"): (True, "header"),
        ("lone.csv", b"Jo,north\nKit,north\n"): (False, ""),
        ("other.csv", b"town,river\nUlm,Danube\n"): (True, "header"),
        ("other.tsv", b"town,river\nUlm,Danube\n"): (True, "header"),
        ("pages.csv", b"item,maker\nnut,Ace\nitem,maker\nbolt,Best\n"): (
            True,
            "header",
        ),
    }
    layouts_df = dialects.detect_layouts(
        make_uploads_df(wide_spark, *(("f", *file) for file in expected))
    )
    assert tuples(layouts_df.orderBy("file_id"), "has_header", "doubts") == list(
        expected.values()
    )


def reference_casts(text, date_format):
    pattern = re.sub(
        "y+|M+|d+",
        lambda match: {"y": "%Y", "M": "%m", "d": "%d"}[match[0][0]],
        date_format,
    )
    casts = {"string": len(text)}
    if re.fullmatch(r"[+-]?[0-9]+([.,][0-9]+)?", text):
        casts["double"] = float(text.replace(",", "."))
    try:
        return casts | {
            "date": (datetime.strptime(text, pattern) - datetime(1970, 1, 1)).days
        }
    except ValueError:
        return casts


def test_sample_load_matches_python_reference(spark, medium_dir, tmp_path):
    formats = by_key(
        queries.partner_file_layouts(spark, medium_dir), "file_id", "date_formats"
    )
    row_counts = Counter()
    columns = defaultdict(lambda: defaultdict(list))
    for file_id, (table, records) in sample_exports(medium_dir).items():
        header, column_formats = SAMPLE_HEADERS[table], dict(
            entry.split("=") for entry in formats[file_id].split()
        )
        for fields in (
            fields
            for fields, is_malformed in records
            if not is_malformed and fields != header
        ):
            row_counts[table] += len(fields) == len(header)
            for i, text in enumerate(fields if len(fields) == len(header) else []):
                for dtype, value in (
                    reference_casts(text, column_formats.get(str(i + 1), "")).items()
                    if text
                    else ()
                ):
                    columns[table, header[i]][dtype].append(value)
    expected = []
    for (table, name), casts in columns.items():
        non_empty = len(casts["string"])
        dtype = next(
            dtype
            for dtype in ("date", "double", "string")
            if 10 * len(casts[dtype]) >= 9 * non_empty
        )
        valid = casts[dtype]
        expected.append(
            (
                table,
                name,
                dtype,
                row_counts[table],
                len(valid),
                non_empty - len(valid),
                float(sum(valid)),
            )
        )

    assert_same_rows(
        queries.partner_table_load(spark, medium_dir, str(tmp_path)), expected
    )
    store = TableStore(spark, tmp_path)
    assert {table: df.columns for table, df in store.items()} == SAMPLE_HEADERS
    assert {table: store.rows_written(table) for table in store} == row_counts


def test_load_infers_names_and_types_overwrites_tables_and_reports_errors(
    spark, tmp_path
):
    exports_df = make_uploads_df(
        spark,
        (
            "a",
            "Pay Run.v2.csv",
            b"day,sum\n"
            + b'2024-01-31,"1.5"\n' * 14
            + b'2024-02-30,n/a\nshort\n"open,1\n',
        ),
        ("b", "pay run.v2.txt", "sum;day\n-2,25;13.02.2024\n".encode("utf-16")),
        ("c", "pay run.v2.tsv", b"03/04/2024\t7\n"),
        ("d", "pay run.v2.csv", b"x|x\n2024-05-06|\n"),
        ("e", "pay run.v2.csv", b"1,2, 3\n"),
        ("f", "pay run.v2.csv", b"Nothing to report.\n"),
        ("g", "blank.csv", b"note,Note\n"),
    )
    load_partner_exports(exports_df, str(tmp_path))
    summary_df = load_partner_exports(exports_df, str(tmp_path)).summary()

    expected = [(date(2024, 1, 31), 1.5)] * 14 + [(None, None)] * 2
    expected += [
        (date(2024, 2, 13), -2.25),
        (date(2024, 3, 4), 7.0),
        (date(2024, 5, 6), None),
    ]
    assert_same_rows(spark.sql("SELECT day, sum FROM pay_run_v2"), expected)
    assert_same_rows(
        summary_df.filter("column_name NOT IN ('day', 'column1')").drop("table_name"),
        [
            ("sum", "double", 19, 16, 1, 25.75),
            ("column0", "double", 19, 1, 0, 1.0),
            ("column2", "string", 19, 1, 0, 2.0),
            *((name, "string", 0, 0, 0, 0.0) for name in ("note", "Note")),
        ],
    )
    problems_store = TableStore(spark, tmp_path / PROBLEMS_FOLDER)
    assert_same_rows(
        problems_store["problems"].drop("table_name"),
        [
            (0, 16, "day", "not a date", "2024-02-30"),
            (0, 16, "sum", "not a double", "n/a"),
            (0, 17, None, "too few fields", "short"),
            (0, 18, None, "bad quoting", '"open,1'),
            (5, None, None, "single_column", None),
        ],
    )
    assert sorted(tuples(problems_store["doubtful_files"], "file_id", "doubts")) == [
        (2, "dates"),
        (6, "header"),
    ]


def test_empty_input_loads_no_tables(spark, tmp_path):
    assert (
        load_partner_exports(make_uploads_df(spark), str(tmp_path)).summary().collect()
        == []
    )

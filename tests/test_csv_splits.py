"""Tests that reading CSV in blocks matches a sequential read on any filesystem.

The test files are synthetic, and many are intentionally malformed.
"""

import csv
import gzip
import io
import random
import zlib

import pytest
from pyspark.sql.functions import crc32, spark_partition_id

from tallyworks.plans.feed_loads import load_finance, load_inventory
from tallyworks.session import derived_session
from tallyworks.sources.csv_fields import read_fields
from tallyworks.sources.csv_files import read_csv_inferred, write_csv
from tallyworks.sources.csv_quotes import QuoteScanner
from tallyworks.sources.folders import Folder
from tallyworks.sources.schemas import FINANCE_SCHEMAS, INVENTORY_SCHEMAS, SCHEMAS
from tallyworks.sources.tables import open_tables
from tallyworks.uploads import queries
from tallyworks.uploads.csv_records import split_uploads
from tallyworks.uploads.delimited import split_csv, split_unknown
from tallyworks.uploads.files import open_uploads, read_upload_lines
from tallyworks.uploads.unknown_records import split_unknown_files
from tests.support import JOB_FAILURE, assert_same_rows, by_key, tuples, make_uploads_df
from tests.test_workbooks import COUNTS_SHEET_XML, build_workbook

FIELDS = [
    "a",
    "",
    'b"',
    '5" x ""y',
    '""',
    '"c,d"',
    '""""',
    '"\n"',
    '"e""\r\n,""f"',
    '",\n\n,"',
    "é",
    "\ufeffg",
]


def session_with_block_size(spark, block_bytes):
    settings = {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }
    return derived_session(spark, settings)


def rows_per_partition(df):
    return [count for _, count in tuples(df.groupBy(spark_partition_id()).count())]


def make_edge_case_csv(rng, num_records):
    fields = [*FIELDS, '"' + "no quote for more than a block\n" * 30 + '"', "x" * 700]
    weights = [20] * len(FIELDS) + [1, 1]
    lines = (",".join(rng.choices(fields, weights, k=2)) for _ in range(num_records))
    text = "".join(
        line + rng.choice(["\n", "\n", "\r\n", "\r", "\n\n"])
        for line in ["k,v", *lines]
    )
    return rng.choice([text, text.rstrip("\r\n")]).encode(
        rng.choice(["utf-8", "utf-8-sig"])
    )


def test_quote_scanner_matches_strict_parser_from_either_initial_state():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices('a,""\r\n', k=rng.randrange(12))) + "\n"
        in_quotes = rng.random() < 0.5
        result = QuoteScanner(text.encode()).read(in_quotes)
        full_text = '"' * in_quotes + text + '"\n' * result.ends_inside
        try:
            records = list(
                filter(
                    None, csv.reader(io.StringIO(full_text, newline=""), strict=True)
                )
            )
        except csv.Error:
            assert result.misquoted, full_text
        else:
            assert not result.misquoted and len(
                result.record_ends
            ) + result.ends_inside == len(records), full_text


def test_fields_of_complete_records_match_strict_parser():
    rng, num_compared = random.Random(5), 0
    for _ in range(20_000):
        text = "".join(rng.choices('aé,,"""\r\n', k=rng.randrange(16))) + "\n"
        scanner = QuoteScanner(text.encode())
        if not any(scanner.read(False)[1:]):
            records = filter(
                None, csv.reader(io.StringIO(text, newline=""), strict=True)
            )
            assert scanner.fields().to_pylist() == [
                list(map(str.encode, fields)) for fields in records
            ], text
            num_compared += 1
    assert num_compared > 5000


@pytest.mark.parametrize("session", ["spark", "wide_spark"])
def test_small_block_read_matches_sequential_read(request, tmp_path, session):
    rng, expected = random.Random(2), []
    for index, num_records in enumerate([0, 3, 200, 300]):
        (tmp_path / f"part-{index}").write_bytes(
            content := make_edge_case_csv(rng, num_records)
        )
        expected += [fields for _, _, fields, _ in split_csv(content) if fields]
    feed_df = read_fields(
        session_with_block_size(request.getfixturevalue(session), 300), str(tmp_path)
    )
    assert feed_df.columns == ["k", "v"] and len(expected) == 503
    assert_same_rows(feed_df.fillna(""), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_quote_in_unquoted_field_does_not_prevent_file_splitting(
    spark, tmp_path, line_end
):
    (tmp_path / "feed.csv").write_text(
        'n,item\n0,5" pipe\n' + '1,"bolt\nlong"\n' * 8000, newline=line_end
    )
    feed_df = read_fields(
        session_with_block_size(spark, 16_000), str(tmp_path / "feed.csv")
    )
    assert dict(tuples(feed_df.groupBy("item").count())) == {
        '5" pipe': 1,
        f"bolt{line_end}long": 8000,
    }
    assert max(rows_per_partition(feed_df)) < 1200


@pytest.mark.parametrize(
    "piece", ["x" * 1000, "x" * 996 + '",\r\n'], ids=["one line", "many lines"]
)
def test_40_mb_field_is_read_intact(spark, tmp_path, piece):
    (tmp_path / "feed.csv").write_bytes(
        f'n,text\n1,a\n2,"{piece.replace('"', '""') * 40_000}"\n3,b\n'.encode()
    )
    feed_df = read_fields(spark, str(tmp_path / "feed.csv"))
    expected = [
        (n, zlib.crc32(text.encode()))
        for n, text in zip("123", ["a", piece * 40_000, "b"])
    ]
    assert_same_rows(feed_df.select("n", crc32("text")), expected)


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
@pytest.mark.parametrize("last_line", ["9,lost\n", '9,""', '9,""\n', '9,"closed"\n'])
def test_unclosed_quote_fails_read(spark, tmp_path, block_bytes, last_line):
    (tmp_path / "feed.csv").write_text('a,b\n1,"open\n' + "2,lost\n" * 40 + last_line)
    with pytest.raises(JOB_FAILURE, match="feed.csv has .*never closed"):
        read_fields(
            session_with_block_size(spark, block_bytes), str(tmp_path / "feed.csv")
        ).collect()


def test_directory_read_skips_only_metadata_and_temporary_files(spark, tmp_path):
    data_files = [
        "part-0",
        "_late.csv",
        ".resent [1].csv",
        "_extra/part+0",
        "day=1/part-0",
        "at 9:30/run 9:31",
    ]
    ignored_files = ["_SUCCESS", "_committed_7", "_temporary/0/part-0", ".DS_Store"]
    for name in data_files + ignored_files:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"name\n{name}\n")
    (tmp_path / "empty").touch()
    (tmp_path / "part-1.gz").write_bytes(gzip.compress(b"name\nzipped\n"))
    assert_same_rows(
        read_fields(spark, str(tmp_path), ["name"]),
        [(name,) for name in [*data_files, "zipped"]],
    )


@pytest.mark.parametrize("loose", [False, True])
def test_parallel_read_of_large_upload_preserves_record_numbers(spark, tmp_path, loose):
    rng = random.Random(3)
    parsable_csv = make_edge_case_csv(rng, 400) + b"\nshort\ntoo,many,fields\n"
    contents = {
        "good.csv": parsable_csv,
        "_50% [hidden].csv": make_edge_case_csv(rng, 100),
        "late: header.csv": b"\r\n" * 600 + b"a\n1",
        "small 9:30+1.csv": b"a\n1\n",
        "blank.csv": b"\n" * 1200,
        "latin.csv": b"a\n" + b"1\n" * 600 + b"\xe9\n",
        "open.csv": b'a\n"' + b"1\n" * 600,
        "misquoted.csv": b"a\n" + b"1\n" * 600 + b'"2"3\n',
    }
    session = session_with_block_size(spark, 500)
    uploads_df = make_uploads_df(session, *(("f", *file) for file in contents.items()))
    if loose:
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content)
        # Fail on any attempt to load an entire large file into memory.
        session.conf.set("spark.sql.sources.binaryFile.maxLength", "500")
        uploads_df = open_uploads(session, str(tmp_path))

    expected = [
        (name, *record)
        for name, content in contents.items()
        for record in split_csv(content)
    ]
    assert {record[-1] for record in expected} == {
        None,
        "empty file",
        "not UTF-8",
        "bad quoting",
    }
    assert_same_rows(split_uploads(uploads_df, ["file_name"]), expected)
    assert (
        len(
            rows_per_partition(
                read_upload_lines(uploads_df.filter("file_name = 'good.csv'"))
            )
        )
        > 4
    )


def make_malformed_export(rng, delimiter, quote, encoding):
    fields = [
        "ab",
        "1",
        "",
        "é",
        '"c,d"',
        '"e""f"',
        '"g\nh"',
        '"' + "long\n" * 150 + '"',
        '"open',
        '"x"y',
        'stray"',
    ]
    weights = [90] * 5 + [20, 20, 2, 4, 4, 4]
    text = "".join(
        ",".join(rng.choices(fields, weights, k=3)) + rng.choice(["\n", "\r\n"])
        for _ in range(300)
    )
    return text.translate(str.maketrans(',"', delimiter + quote)).encode(encoding)


@pytest.mark.parametrize("session, loose", [("spark", True), ("wide_spark", False)])
def test_block_read_of_malformed_unknown_dialect_matches_sequential_read(
    request, tmp_path, session, loose
):
    rng = random.Random(4)
    layouts = [
        (",", '"', "utf-8"),
        (";", "'", "utf-8-sig"),
        ("\t", '"', "cp1252"),
        ("|", '"', "utf-16"),
    ]
    contents = [make_malformed_export(rng, *layout) for layout in layouts]
    contents += [
        b"a|b\n" * 300 + b"\xe9|b",
        b'"a";b\n"never closed;' + b"1;2\n" * 300,
        b'"a\\"b,",1\n' * 99,
    ]
    contents += [
        b"\n" * 900,
        b"text\n" * 200 + b"\0",
        b"a,b\n",
        b'"' + b"one record\n" * 99 + b'"',
    ]
    session = session_with_block_size(request.getfixturevalue(session), 400)
    uploads_df = make_uploads_df(
        session, *(("f", str(index), content) for index, content in enumerate(contents))
    )
    if loose:
        for index, content in enumerate(contents):
            (tmp_path / str(index)).write_bytes(content)
        uploads_df = open_uploads(session, str(tmp_path))

    expected = [
        (str(index), *record)
        for index, content in enumerate(contents)
        for record in split_unknown(content)
    ]
    assert sum(record[-1] is True for record in expected) > 40
    assert_same_rows(
        split_unknown_files(uploads_df, ["file_name"]).drop("digest"), expected
    )


@pytest.mark.parametrize("loose", [False, True])
def test_block_read_of_utf16_matches_sequential_read(spark, tmp_path, loose):
    rng = random.Random(6)
    # In UTF-16 these characters contain CR/LF bytes, and adjacent ones form full line breaks at unaligned offsets.
    fields = ["上", "Āਅ一Ċ一", "不അĀ", "😊", '"two\r\nlines"', "", "1,5", "上" * 500]
    lines = ("\t".join(rng.choices(fields, [30] * 7 + [1], k=3)) for _ in range(150))
    text = "\ufeff" + "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    contents = [
        (text + suffix).encode(encoding)
        for encoding in ("utf-16-le", "utf-16-be")
        for suffix in ("", "a\tb\tਅĀ")
    ]
    contents += [
        contents[0][:-1],
        contents[0] + b"\x00\xd8a\x00",
        ("\n" * 600).encode("utf-16"),
    ]
    session = session_with_block_size(spark, 401)
    uploads_df = make_uploads_df(
        session, *(("f", str(index), content) for index, content in enumerate(contents))
    )
    if loose:
        for index, content in enumerate(contents):
            (tmp_path / str(index)).write_bytes(content)
        # Fail on any attempt to load an entire large file into memory.
        session.conf.set("spark.sql.sources.binaryFile.maxLength", "401")
        uploads_df = open_uploads(session, str(tmp_path))

    expected = [
        (str(index), *record)
        for index, content in enumerate(contents)
        for record in split_unknown(content)
    ]
    assert len(expected) == 605 and {record[1] for record in expected} == {
        "utf-16",
        None,
    }
    assert_same_rows(
        split_unknown_files(uploads_df, ["file_name"]).drop("digest"), expected
    )


def test_feed_loads_read_and_write_spark_only_mount(spark, small_dir, mounted):
    tables = open_tables(spark, small_dir)
    session = session_with_block_size(spark, 100_000)
    for name in SCHEMAS:
        write_csv(tables[name], f"{mounted}/feeds/{name}.csv")

    totals_df = load_inventory(session, f"{mounted}/feeds", f"{mounted}/stock")
    assert by_key(totals_df, "source", "rows_read") == {
        name: tables[name].count() for name in INVENTORY_SCHEMAS
    }
    load_finance(session, f"{mounted}/feeds", f"{mounted}/books")
    for name, schema in FINANCE_SCHEMAS.items():
        assert_same_rows(
            open_tables(spark, f"{mounted}/books")[name].select(schema.names),
            tables[name],
        )
    inferred_df = read_csv_inferred(session, f"{mounted}/feeds/inventory_snapshot.csv")
    assert (
        inferred_df.dtypes[0] == ("snapshot_date", "date")
        and inferred_df.sparkSession is session
    )


def test_uploads_load_from_spark_only_mount(spark, tmp_path, mounted, monkeypatch):
    monkeypatch.delattr(Folder, "copy_in")
    (tmp_path / "north").mkdir()
    files = {
        "_big.csv": b"n\n" + b"1\n" * 5000,
        "_few.csv": b"n\n1\n",
        "stock.xlsx": build_workbook(Counts=COUNTS_SHEET_XML),
    }
    for name, content in files.items():
        (tmp_path / "north" / name).write_bytes(content)
    session = session_with_block_size(spark, 4000)
    files_df = open_uploads(session, mounted).select("folder", "file_name")
    assert_same_rows(files_df, [(f"{mounted}/north", name) for name in files])
    assert by_key(
        queries.csv_folder_load(session, mounted), "table_name", "row_count"
    ) == {"big": 5000, "few": 1}
    assert tuples(queries.workbook_folder_ingest(session, mounted), "filled_cells") == [
        (5,)
    ]

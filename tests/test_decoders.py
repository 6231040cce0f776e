"""Fuzz the file parsers with synthetic, randomly corrupted input to check that no upload can fail a job."""

import csv
import io
import random

from tallyworks.uploads.delimited import split_csv, split_unknown
from tallyworks.uploads.xlsx import sheet_cells, sheet_parts
from tests.test_workbooks import COUNTS_SHEET_XML, build_workbook

BYTE_FRAGMENTS = [
    b"a",
    b"1",
    b" ",
    b",",
    b";",
    b"\t",
    b"|",
    b'"',
    b"'",
    b"\\",
    b"\n",
    b"\r",
    b"\xc3\xa9",
    b"\xff\xfe",
    b"\x00",
]


def test_arbitrary_bytes_yield_records_or_error():
    rng = random.Random(1)
    for _ in range(5000):
        content = b"".join(rng.choices(BYTE_FRAGMENTS, k=rng.randrange(12)))
        (_, header, _, error), *records = split_csv(content)
        assert (header is None) == (error is not None) and not (error and records)
        assert {len(row) for row in split_unknown(content)} == {8}


def test_csv_round_trip_preserves_rows():
    rng = random.Random(2)
    for _ in range(500):
        rows = [
            ["".join(rng.choices('a ,"\r\né', k=rng.randrange(4))) for _ in range(2)]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerows(rows)
        assert [
            fields or header
            for _, header, fields, _ in split_csv(buffer.getvalue().encode())
        ] == rows


def cells_if_readable(content):
    rows = [
        (sheet, *row)
        for sheet, *parts in sheet_parts(content)
        for row in sheet_cells(*parts)
    ]
    return None if any(readable is False for *_, readable in rows) else rows


def test_corrupt_workbook_is_fully_read_or_rejected():
    rng = random.Random(3)
    workbook = build_workbook(Counts=COUNTS_SHEET_XML)
    allowed_results = [cells_if_readable(workbook), None]
    assert len(allowed_results[0]) == 6
    for offset in range(len(workbook)):
        assert cells_if_readable(workbook[:offset]) is None
        for byte in (0, 12, 14, 255, rng.randrange(256)):
            assert (
                cells_if_readable(
                    workbook[:offset] + bytes([byte]) + workbook[offset + 1 :]
                )
                in allowed_results
            )

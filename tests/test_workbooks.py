"""Tests for XLSX ingestion, using workbooks built from raw XML. Corrupt files are synthetic and intentional."""

import csv
import io
import zipfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyworks.sources.store import TableStore
from tallyworks.uploads import queries, workbooks, xlsx
from tests.support import assert_same_rows, tuples, make_uploads_df

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

SHARED_STRINGS_XML = "<si><t>item</t></si><si><r><t>big </t></r><r><t>bolt</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"

COUNTS_SHEET_XML = """
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>idle</t></is></c><c r="AA1"><v>2024</v></c></row>
<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="s"><v>2</v></c><c r="AA2"><f>1+1</f><v>2.50</v></c></row>
<row r="3"><c r="A3"/><c r="B3"><f>NOW()</f></c></row>
<row r="9"><c r="A9" t="inlineStr"><is><t xml:space="preserve"> </t></is></c><c r="C9" t="b"><v>0</v></c></row>
<row><c t="str"><v>a,"b"</v></c></row>
"""


def build_workbook(compression=zipfile.ZIP_DEFLATED, /, **sheets):
    def build_rels_xml(*relationships):
        entries_xml = "".join(
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f"<Relationships>{entries_xml}</Relationships>"

    sheets_xml = "".join(f'<sheet name="{name}" r:id="id{name}"/>' for name in sheets)
    parts = {
        "_rels/.rels": build_rels_xml(("main", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            ("strings", "sharedStrings", "strings.xml"),
            *((f"id{name}", "worksheet", f"/xl/{name}.xml") for name in sheets),
        ),
        "xl/strings.xml": f"<sst {SPREADSHEET_XMLNS}>{SHARED_STRINGS_XML}</sst>",
        **{
            f"xl/{name}.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{sheets[name]}</sheetData></worksheet>"
            for name in sheets
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def uploads(spark):
    valid = build_workbook(
        Counts=COUNTS_SHEET_XML,
        Blank="",
        Headed='<row r="1"><c r="A1"><v>1</v></c></row>',
    )
    return make_uploads_df(
        spark,
        ("north", "stock.v2.xlsx", valid),
        ("north", "cut.xlsx", valid[:300]),
        ("north", "half.xlsx", build_workbook(Counts=COUNTS_SHEET_XML, Broken="<row>")),
        ("north", "stock.XLSX", valid),
    )


def test_cells_preserve_position_and_stored_value(uploads):
    cells = [
        (2, 1, "item", "big bolt"),
        (2, 27, "2024", "2.50"),
        (9, 1, "item", " "),
        (9, 3, None, "false"),
    ]
    cells.append((10, 1, "item", 'a,"b"'))
    assert_same_rows(
        workbooks.read_data_cells(uploads), [(0, "Counts", *cell) for cell in cells]
    )


@pytest.mark.parametrize("compression", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED])
def test_large_workbook_is_parsed_atomically_with_one_task_per_sheet(
    spark, compression
):
    rows_xml = "".join(
        f'<row><c t="s"><v>0</v></c><c><v>{row_no}</v></c></row>'
        for row_no in range(1, 3001)
    )
    sheets = {f"Week{week}": rows_xml for week in range(6)}
    valid = build_workbook(compression, **sheets)
    corrupt = build_workbook(compression, **sheets, Broken=f"{rows_xml}<row>")
    uploads_df = make_uploads_df(
        spark,
        *(
            ("f", "x.xlsx", content)
            for content in (valid, corrupt, valid[: len(valid) // 2])
        ),
    )

    partitions_df = (
        workbooks.parse_sheets(uploads_df.filter("file_id = 0"))
        .select("sheet", spark_partition_id())
        .distinct()
    )
    assert len({partition_id for _, partition_id in tuples(partitions_df)}) == min(
        len(sheets), spark.sparkContext.defaultParallelism
    )
    cells = [
        cell
        for row_no in range(2, 3001)
        for cell in [(row_no, 1, "item", "item"), (row_no, 2, "1", str(row_no))]
    ]
    assert_same_rows(
        workbooks.read_data_cells(uploads_df),
        [(0, sheet, *cell) for sheet in sheets for cell in cells],
    )


def test_each_workbook_part_is_parsed_once(monkeypatch):
    parse_counts = Counter()
    original_elements = xlsx._elements
    monkeypatch.setattr(
        xlsx,
        "_elements",
        lambda part, tag: parse_counts.update([tag]) or original_elements(part, tag),
    )
    sheets = xlsx.sheet_parts(
        build_workbook(A=COUNTS_SHEET_XML, B=COUNTS_SHEET_XML, C=COUNTS_SHEET_XML)
    )
    assert (parse_counts["si"], parse_counts["row"]) == (1, 0)
    assert [len(list(xlsx.sheet_cells(*parts))) for _, *parts in sheets] == [6, 6, 6]
    assert (parse_counts["si"], parse_counts["row"]) == (1, 3)


def test_sheets_are_cleaned_stored_and_overwritten_on_reingest(uploads, tmp_path):
    workbooks.ingest_workbooks(uploads, str(tmp_path / "store"))
    store = workbooks.ingest_workbooks(uploads, str(tmp_path / "store"))
    assert_same_rows(
        store["sheets"],
        [(0, "Counts", "stock.v2--Counts.csv", 3, 3, 5, "ok")]
        + [
            (0, name, f"stock.v2--{name}.csv", 0, 0, 0, "ok")
            for name in ("Blank", "Headed")
        ]
        + [(file_id, "", None, None, None, None, "unreadable") for file_id in (1, 2)],
    )
    expected_lines = [
        "item,column_3,2024",
        "big bolt,,2.50",
        '" ",false,',
        '"a,""b""",,',
    ]
    sheet_df = workbooks.find_sheet(
        store["sheet_lines"], "north", "stock.v2--Counts.csv"
    )
    assert [line for (line,) in tuples(sheet_df)] == expected_lines
    workbooks.export_sheet_files(store["sheet_lines"], str(tmp_path / "files"))
    (part_file,) = tmp_path.glob(
        "files/folder=north/output_name=stock.v2--Counts.csv/*/part-*"
    )
    assert part_file.read_text().splitlines() == expected_lines


def test_sample_sheets_round_trip_through_csv(spark, medium_dir, tmp_path):
    summary_df = queries.workbook_folder_ingest(spark, medium_dir, str(tmp_path))
    sheets = defaultdict(list)
    for row in TableStore(spark, tmp_path)["sheet_lines"].orderBy("row_no").collect():
        sheets[row.file_id, row.sheet] += csv.reader(io.StringIO(row.line, newline=""))
    value_counts = Counter(
        (*key, value)
        for key, (_, *rows) in sheets.items()
        for row in rows
        for value in row
        if value
    )
    assert value_counts == Counter(
        tuples(queries.workbook_cells(spark, medium_dir), "file_id", "sheet", "value")
    )
    assert_same_rows(
        summary_df.filter("row_count > 0").select(
            "file_id", "sheet", "row_count", "column_count"
        ),
        [(*key, len(rows), len(header)) for key, (header, *rows) in sheets.items()],
    )

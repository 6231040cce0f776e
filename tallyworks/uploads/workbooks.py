"""Parse uploaded workbooks into a long-format table of cells and convert each sheet to cleaned CSV text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    lit,
    replace,
    transform,
    when,
)

from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore
from tallyworks.uploads.files import decode_files, spread
from tallyworks.uploads.xlsx import sheet_cells, sheet_parts

EXTENSION = ".xlsx"

_SHEET_KEY = ["file_id", "sheet"]


def parse_sheets(workbooks: DataFrame) -> DataFrame:
    """Parse every sheet with ``xlsx.sheet_cells``, distributing a workbook's sheets across tasks."""
    sheets = decode_files(
        workbooks, sheet_parts, "sheet string, part binary, strings binary"
    )
    cell_schema = (
        "row_no int, column_no int, header string, value string, readable boolean"
    )
    return decode_files(
        spread(sheets, workbooks), sheet_cells, cell_schema, inputs=("part", "strings")
    )


def _decode_workbooks(uploads: DataFrame, *extra_cols: str) -> DataFrame:
    """Return all cells plus one row per sheet. A workbook with any unreadable sheet yields only one row, with a null sheet."""
    workbooks = uploads.filter(col("file_name").endswith(EXTENSION)).select(
        "file_id", *extra_cols, "content"
    )
    parsed = materialize(parse_sheets(workbooks))
    unreadable = materialize(
        parsed.filter("NOT readable").select("file_id", *extra_cols).distinct()
    )
    return union_by_name(
        [
            lookup_join(
                parsed.drop("readable"), unreadable.select("file_id"), "file_id", "anti"
            ),
            unreadable,
        ]
    )


def read_data_cells(uploads: DataFrame) -> DataFrame:
    """Return each non-empty cell below the header row in all readable workbooks, with its position and column header."""
    return _decode_workbooks(uploads).filter("value IS NOT NULL")


def _sheet_summary(decoded: DataFrame) -> DataFrame:
    def count_if_readable(count_expr: str, alias: str) -> Column:
        return expr(f"IF(sheet IS NULL, NULL, {count_expr}) AS {alias}")

    sizes = decoded.groupBy(*_SHEET_KEY, "output_name").agg(
        count_if_readable("count(DISTINCT row_no)", "row_count"),
        count_if_readable("count(DISTINCT column_no)", "column_count"),
        count_if_readable("count(value)", "filled_cells"),
    )
    return sizes.withColumn(
        "status", expr("IF(sheet IS NULL, 'unreadable', 'ok')")
    ).fillna("", ["sheet"])


def _to_csv_line(fields_expr: str) -> Column:
    """Join an array of strings into one CSV record, quoting the fields that need it."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'[",\r\n]|\A\s|\s\z'), quoted).otherwise(field)

    return array_join(transform(expr(fields_expr), quote_if_needed), ",", "").alias(
        "line"
    )


def _sheet_lines(cells: DataFrame) -> DataFrame:
    """Convert sheets to CSV lines. The input has only non-empty cells, so empty rows and columns are omitted.

    No group is larger than one row of a sheet, which the file format limits to 16,384 cells.
    """
    layouts = cells.groupBy(*_SHEET_KEY, "folder", "output_name").agg(
        expr("array_sort(collect_set(struct(column_no, header))) AS columns")
    )
    rows = cells.groupBy(*_SHEET_KEY, "row_no").agg(
        expr("map_from_entries(collect_list(struct(column_no, value))) AS cells")
    )
    key_cols = ["folder", "output_name", *_SHEET_KEY]
    headers = layouts.select(
        *key_cols,
        lit(1).alias("row_no"),
        _to_csv_line(
            "transform(columns, kept -> coalesce(kept.header, 'column_' || kept.column_no))"
        ),
    )
    records = lookup_join(rows, layouts, _SHEET_KEY, keys_from=cells).select(
        *key_cols,
        "row_no",
        _to_csv_line("transform(columns, kept -> cells[kept.column_no])"),
    )
    return union_by_name([headers, records])


def ingest_workbooks(uploads: DataFrame, output_dir: str) -> TableStore:
    """Overwrite the ``sheets`` table (each sheet's size and status) and the ``sheet_lines`` table (its CSV text).

    Lines are sorted by ``folder`` and ``output_name`` for fast sheet lookups without writing one file per sheet.
    """
    output_name = expr(
        f"left(file_name, length(file_name) - {len(EXTENSION)}) || '--' || sheet || '.csv'"
    )
    decoded = _decode_workbooks(uploads, "folder", "file_name").withColumn(
        "output_name", output_name
    )
    lines = _sheet_lines(decoded.filter("value IS NOT NULL")).orderBy(
        "folder", "output_name", "file_id", "row_no"
    )
    store = TableStore(uploads.sparkSession, output_dir)
    store.write(replace={"sheets": _sheet_summary(decoded), "sheet_lines": lines})
    return store


def find_sheet(sheet_lines: DataFrame, folder: str, output_name: str) -> DataFrame:
    """Return the CSV lines of one ingested sheet, header first."""
    matching_lines = sheet_lines.filter(
        (col("folder") == folder) & (col("output_name") == output_name)
    )
    return matching_lines.orderBy("file_id", "row_no").select("line")


def export_sheet_files(sheet_lines: DataFrame, path: str) -> None:
    """Write one CSV text file per sheet to a new directory, partitioned as ``folder=.../output_name=.../file_id=...``."""
    partition_cols = ["folder", "output_name", "file_id"]
    sorted_lines = sheet_lines.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "row_no"
    )
    sorted_lines.select(*partition_cols, "line").write.partitionBy(
        *partition_cols
    ).text(path)

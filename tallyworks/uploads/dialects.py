"""Read delimited files with an unknown layout.

The delimiter and quoting are detected during parsing. The header row and each column's date format are inferred from
all cells in the file. If header detection is inconclusive, sibling files break the tie.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    size,
    str_to_map,
    struct,
    transform,
    try_element_at,
    try_to_date,
    when,
)

from tallyworks.operators.joins import lookup_join
from tallyworks.session import computed_once
from tallyworks.sources.scratch import materialize
from tallyworks.uploads.headers import header_evidence
from tallyworks.uploads.unknown_records import split_unknown_files

# Candidate date formats and the regex a value must match. If a file is ambiguous, the earlier format is used.
DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/M/d": r"\d{4}/\d\d?/\d\d?",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "M.d.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "d-M-yyyy": r"\d\d?-\d\d?-\d{4}",
    "M-d-yyyy": r"\d\d?-\d\d?-\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d/M/yyyy": r"\d\d?/\d\d?/\d{4}",
}

# Values that are unlikely to be column names: booleans, and numbers, dates and times with any separators.
_DATA_LIKE = r"(?i)\A *(?:true|false|[+-]?[.,]?\d[\d.,:/ -]*(?:e[+-]?\d+)?) *\z"
_YEAR = r"\A(?:19|20)\d\d\z"

_FILE_COLUMNS = [
    "file_id",
    "folder",
    "file_name",
    "encoding",
    "delimiter",
    "quote",
    "escape",
    "column_count",
]


def _parse_date(text: Column, date_format: str) -> Column:
    return when(
        text.rlike(rf"\A{DATE_FORMATS[date_format]}\z"), try_to_date(text, date_format)
    )


def parse_column_date(text: Column, position: Column) -> Column:
    """Parse a date using the file's ``date_formats`` entry for the zero-based ``position``. Returns null if invalid."""
    col_format = try_element_at(
        str_to_map("date_formats", lit(" "), lit("=")), (position + 1).cast("string")
    )
    return coalesce(
        *(when(col_format == fmt, _parse_date(text, fmt)) for fmt in DATE_FORMATS)
    )


def _profile_columns(cells: DataFrame) -> DataFrame:
    """Compute each column's header vote and the number of cells that each date format parses.

    The vote is positive if the first cell is text above mostly data-like values, or a year above mostly non-years. It
    is negative if the first cell is empty or any other data-like value.
    """
    value = col("value")
    body_count_sql = "count_if(record_no > 1 AND value <> '')"
    vote_sql = f"""
        CASE WHEN bool_or(record_no = 1 AND value <> '' AND NOT is_data)
                 THEN IF(2 * count_if(record_no > 1 AND is_data) > {body_count_sql}, 1, 0)
             WHEN bool_or(record_no = 1 AND is_year) AND 2 * count_if(record_no > 1 AND is_year) <= {body_count_sql} THEN 0.5
             WHEN bool_or(record_no = 1) THEN -1
        END AS vote"""
    date_counts = [
        count(when(col("is_data"), _parse_date(value, date_format)))
        for date_format in DATE_FORMATS
    ]
    return (
        cells.withColumns(
            {"is_data": value.rlike(_DATA_LIKE), "is_year": value.rlike(_YEAR)}
        )
        .groupBy(*_FILE_COLUMNS, "position")
        .agg(
            expr("count(record_no) AS records"),
            expr("count_if(width <> column_count) AS ragged"),
            expr("count_if(badly_quoted) AS badly_quoted"),
            expr(vote_sql),
            array(*date_counts).alias("dates"),
        )
    )


def _best_date_format(dated: Column) -> Column:
    """Select the date format that parses the most values in a column, breaking ties by file-wide match counts."""
    scores = arrays_zip(dated["dates"], col("file_dates"))
    best_score = array_max(scores)
    return struct(
        dated["position"].alias("position"),
        get(lit(list(DATE_FORMATS)), array_position(scores, best_score) - 1).alias(
            "date_format"
        ),
        (size(array_remove(scores, best_score)) < len(DATE_FORMATS) - 1).alias(
            "is_guess"
        ),
    )


def _profile_files(cells: DataFrame) -> DataFrame:
    """Aggregate column profiles to one row per file."""
    return (
        _profile_columns(cells)
        .groupBy(*_FILE_COLUMNS)
        .agg(
            expr("max(records) AS records"),
            expr("max(ragged) AS ragged_rows"),
            expr("max(badly_quoted) AS badly_quoted_rows"),
            expr("sum(vote) AS votes"),
            array(*(F.sum(col("dates")[i]) for i in range(len(DATE_FORMATS)))).alias(
                "file_dates"
            ),
            expr(
                "sort_array(collect_list(IF(array_max(dates) > 0, struct(position, dates), NULL))) AS dated"
            ),
        )
    )


def _resolve_layouts(file_profiles: DataFrame) -> DataFrame:
    """Derive each file's layout from its profile, using the joined ``header_evidence`` to break tied header votes."""
    status_sql = """
        CASE WHEN encoding IS NULL THEN 'binary'
             WHEN records = 0 THEN 'empty'
             WHEN column_count = 1 THEN 'single_column'
             ELSE 'delimited'
        END AS status"""
    has_header_sql = "IF(votes = 0, is_header, votes > 0)"
    ambiguity_checks = {
        "delimiter": "2 * ragged_rows >= records",
        "header": "votes = 0 AND NOT is_sure",
        "dates": "array_max(dated.is_guess)",
    }
    flags_sql = ", ".join(
        f"IF(records > 0 AND {check}, '{name}', NULL)"
        for name, check in ambiguity_checks.items()
    )
    return file_profiles.withColumn(
        "dated", transform("dated", _best_date_format)
    ).selectExpr(
        "file_id",
        "folder",
        "file_name",
        status_sql,
        "encoding",
        "IF(column_count > 1, delimiter, NULL) AS delimiter",
        "quote",
        "escape",
        f"{has_header_sql} AS has_header",
        "get(dated, 0).date_format AS date_format",
        "array_join(transform(dated, each -> (each.position + 1) || '=' || each.date_format), ' ') AS date_formats",
        "column_count",
        f"records - IF({has_header_sql}, 1, 0) AS row_count",
        "ragged_rows",
        "badly_quoted_rows",
        f"concat_ws(' ', {flags_sql}) AS doubts",
    )


@dataclass
class DelimitedFiles:
    """Uploaded files, each parsed once with its detected dialect on first access."""

    uploads: DataFrame

    @computed_once
    def records(self) -> DataFrame:
        """Return each record's ``fields`` and one-based number, with its file's dialect and content ``digest``."""
        return materialize(
            split_unknown_files(self.uploads, ["file_id", "folder", "file_name"])
        )

    @property
    def cells(self) -> DataFrame:
        explode_sql = "posexplode_outer(fields) AS (position, value)"
        return self.records.selectExpr(
            "* EXCEPT (fields)", "size(fields) AS width", explode_sql
        )

    @computed_once
    def layouts(self) -> DataFrame:
        file_profiles = materialize(_profile_files(self.cells))
        evidence = header_evidence(self.records, file_profiles.filter("votes = 0"))
        return materialize(
            _resolve_layouts(file_profiles.join(evidence, "file_id", "left"))
        )


def detect_layouts(uploads: DataFrame) -> DataFrame:
    """Detect whether each file is delimited text, regardless of name, and its dialect, header, date formats and size.

    ``date_formats`` lists the format of each date column, such as ``2=d.M.yyyy``, and ``date_format`` is the first
    of these. ``doubts`` lists the properties that were ambiguous: ``delimiter``, ``header`` or ``dates``.
    """
    return DelimitedFiles(uploads).layouts


def read_cells(uploads: DataFrame) -> DataFrame:
    """Return every non-empty data cell with its column name, parsed date (if any) and its file's ``doubts``."""
    files = DelimitedFiles(uploads)
    cells = files.cells.filter("value <> ''").select(
        "file_id", "record_no", "position", "value"
    )
    enriched = lookup_join(
        cells,
        files.layouts.select("file_id", "has_header", "date_formats", "doubts"),
        "file_id",
    )
    first_row_cells = cells.filter("record_no = 1").selectExpr(
        "file_id", "position", "value AS top"
    )
    return (
        lookup_join(
            enriched, first_row_cells, ["file_id", "position"], "left", keys_from=cells
        )
        .filter("record_no > 1 OR NOT has_header")
        .select(
            "file_id",
            expr("record_no - IF(has_header, 1, 0) AS row_no"),
            expr("position + 1 AS column_no"),
            expr(
                "coalesce(IF(has_header, top, NULL), 'column_' || (position + 1)) AS column_name"
            ),
            "value",
            parse_column_date(col("value"), col("position")).alias("date_value"),
            "doubts",
        )
    )

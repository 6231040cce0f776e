"""Conform partner exports with varying encodings, dialects, date formats and decimal separators into typed tables.

Files with the same name are unioned by column name. A file without a valid header uses the most common header among
its siblings (files with the same name and column count).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    isnull,
    min_by,
    mode,
    struct,
    transform,
    translate,
    when,
)

from tallyworks.functions.names import deduplicate_names
from tallyworks.functions.numbers import is_finite, stable_sum
from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.session import computed_once
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore
from tallyworks.uploads.csv_tables import PROBLEMS_FOLDER, table_name
from tallyworks.uploads.dialects import DelimitedFiles, parse_column_date

MIN_TYPE_MATCH_PERCENT = 90

_COLUMN_KEY = ["table_name", "column_name"]


def _number(text: Column) -> Column:
    """Parse an optionally signed number with a decimal point or comma. Return null if it is invalid or not finite."""
    value = when(
        text.rlike(r"\A[+-]?[0-9]++(?:[.,][0-9]++)?\z"),
        translate(text, ",", ".").cast("double"),
    )
    return when(is_finite(value), value)


def _candidate_casts(field: Column, position: Column) -> Column:
    """Return a struct of the field cast to each candidate column type."""
    text = when(field != "", field)
    return struct(
        text.alias("string"),
        parse_column_date(text, position).alias("date"),
        _number(text).alias("double"),
    )


@dataclass
class PartnerTables:
    """Typed tables built from exports. A column is a date or double if at least ``min_percent`` of its values parse."""

    files: DelimitedFiles
    min_percent: int = MIN_TYPE_MATCH_PERCENT

    @property
    def _layouts(self) -> DataFrame:
        return self.files.layouts.withColumn("table_name", table_name(col("file_name")))

    @computed_once
    def _named_files(self) -> DataFrame:
        """Resolve each delimited file's column ``names`` from its header, its siblings' header or positional defaults."""
        first_records = self.files.records.filter("record_no = 1").select(
            "file_id", "fields"
        )
        valid_header_expr = "has_header AND size(fields) = column_count AND fields = array_distinct(array_remove(fields, ''))"
        file_headers = materialize(
            self._layouts.filter("delimiter IS NOT NULL")
            .join(first_records, "file_id")
            .withColumn("header", F.expr(f"IF({valid_header_expr}, fields, NULL)"))
        )
        most_common_headers = (
            file_headers.filter("header IS NOT NULL")
            .groupBy("table_name", "column_count", "header")
            .agg(F.expr("struct(-count(*), min(file_id)) AS standing"))
            .groupBy("table_name", "column_count")
            .agg(min_by("header", "standing").alias("borrowed"))
        )
        names_expr = "coalesce(header, borrowed, transform(sequence(0, column_count - 1), n -> 'column' || n)) AS names"
        candidate_headers = lookup_join(
            file_headers, most_common_headers, ["table_name", "column_count"], "left"
        )
        return materialize(
            candidate_headers.selectExpr(
                "file_id", "table_name", "has_header", "date_formats", names_expr
            )
        )

    @computed_once
    def _records(self) -> DataFrame:
        """Return each data record with its candidate casts in ``readings``, or its rejection reason in ``problem``."""
        problem_expr = """
            CASE WHEN badly_quoted THEN 'bad quoting'
                 WHEN size(fields) < column_count THEN 'too few fields'
                 WHEN size(fields) > column_count THEN 'too many fields'
            END"""
        data_records = lookup_join(
            self.files.records, self._named_files, "file_id"
        ).filter("record_no > 1 OR NOT has_header")
        validated_records = data_records.withColumn(
            "problem", F.expr(problem_expr)
        ).select(
            "file_id",
            "table_name",
            "record_no",
            "names",
            "problem",
            when(isnull("problem"), transform("fields", _candidate_casts)).alias(
                "readings"
            ),
            F.expr("IF(problem IS NULL, NULL, array_join(fields, delimiter)) AS value"),
        )
        return materialize(validated_records, partition_by="table_name")

    @property
    def _values(self) -> DataFrame:
        unpivot_expr = "inline(arrays_zip(names, readings)) AS (column_name, reading)"
        return self._records.selectExpr(
            "file_id", "table_name", "record_no", unpivot_expr
        ).filter("reading.string IS NOT NULL")

    @computed_once
    def _columns(self) -> DataFrame:
        """Infer each column's type and select its totals. All three candidate types are aggregated in a single pass."""
        measure_exprs = {
            "date": "unix_date(reading.date)",
            "double": "reading.double",
            "string": "length(reading.string)",
        }
        totals = [
            struct(
                count(measure).alias("value_count"),
                stable_sum(measure).alias("control_total"),
            ).alias(dtype)
            for dtype, measure in (
                (dtype, F.expr(expr).cast("double"))
                for dtype, expr in measure_exprs.items()
            )
        ]
        threshold_expr = f"greatest({self.min_percent:d} * string.value_count, 1)"
        type_expr = f"""
            CASE WHEN 100 * date.value_count >= {threshold_expr} THEN 'date'
                 WHEN 100 * double.value_count >= {threshold_expr} THEN 'double'
                 ELSE 'string'
            END"""
        selected_totals_expr = "CASE column_type WHEN 'date' THEN date WHEN 'double' THEN double ELSE string END"
        declared_columns = self._named_files.selectExpr(
            "table_name", "posexplode(names) AS (position, column_name)"
        )
        return materialize(
            union_by_name([declared_columns, self._values])
            .groupBy(*_COLUMN_KEY)
            .agg(mode("position", True).alias("position"), *totals)
            .withColumn("column_type", F.expr(type_expr))
            .withColumn("own", F.expr(selected_totals_expr))
            .withColumn("bad_values", F.expr("string.value_count - own.value_count"))
            .select(*_COLUMN_KEY, "position", "column_type", "own.*", "bad_values")
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return each table's valid records. Empty fields, missing columns and values that fail to cast are null."""
        schemas: dict[str, dict[str, str]] = {}
        for column in self._columns.orderBy("position", "column_name").collect():
            schemas.setdefault(column.table_name, {})[
                column.column_name
            ] = column.column_type
        return {
            table: self._records.filter(
                isnull("problem") & (col("table_name") == table)
            )
            .select(
                *(
                    get("readings", array_position("names", name) - 1)[dtype]
                    for name, dtype in schema.items()
                )
            )
            .toDF(*deduplicate_names(schema))
            for table, schema in schemas.items()
        }

    def summary(self) -> DataFrame:
        """Return each column's type, counts and control total (the sum of its numbers, epoch days or string lengths)."""
        row_counts = (
            self._records.filter("problem IS NULL")
            .groupBy("table_name")
            .agg(count("*").alias("row_count"))
        )
        column_stats = self._columns.join(row_counts, "table_name", "left").fillna(
            0, ["row_count"]
        )
        return column_stats.select(
            *_COLUMN_KEY,
            "column_type",
            "row_count",
            "value_count",
            "bad_values",
            "control_total",
        )

    def problems(self) -> DataFrame:
        """Report the reason for each skipped file, bad record (with ``record_no``) and bad value (also with ``column_name``)."""
        skipped_files = self._layouts.filter("delimiter IS NULL").selectExpr(
            "file_id", "table_name", "status AS problem"
        )
        bad_records = self._records.filter("problem IS NOT NULL").drop(
            "names", "readings"
        )
        bad_values = (
            lookup_join(
                self._values,
                self._columns.filter("bad_values > 0").select(
                    *_COLUMN_KEY, "column_type"
                ),
                _COLUMN_KEY,
            )
            .filter(
                "IF(column_type = 'date', reading.date IS NULL, reading.double IS NULL)"
            )
            .selectExpr(
                "*", "'not a ' || column_type AS problem", "reading.string AS value"
            )
        )
        all_problems = union_by_name([skipped_files, bad_records, bad_values])
        return all_problems.select(
            "file_id", "table_name", "record_no", "column_name", "problem", "value"
        )

    def doubtful_files(self) -> DataFrame:
        """Return loaded files with ambiguous ``dates``, ``header`` or ``delimiter``, and the settings assumed for them."""
        ambiguous_files = self._layouts.filter("delimiter IS NOT NULL AND doubts <> ''")
        return ambiguous_files.select(
            "file_id",
            "folder",
            "table_name",
            "doubts",
            "delimiter",
            "has_header",
            "date_formats",
        )


def load_partner_exports(
    exports: DataFrame, output_dir: str, min_percent: int = MIN_TYPE_MATCH_PERCENT
) -> PartnerTables:
    """Create or replace one stored table and one view per table name.

    Also write ``problems`` and ``doubtful_files`` to the ``PROBLEMS_FOLDER`` subfolder for follow-up with partners.
    """
    spark = exports.sparkSession
    partner_tables = PartnerTables(DelimitedFiles(exports), min_percent)
    quality_reports = {
        "problems": partner_tables.problems(),
        "doubtful_files": partner_tables.doubtful_files(),
    }
    TableStore(spark, f"{output_dir}/{PROBLEMS_FOLDER}").write(replace=quality_reports)
    store = TableStore(spark, output_dir)
    store.write(replace=partner_tables.tables())
    store.create_views()
    return partner_tables

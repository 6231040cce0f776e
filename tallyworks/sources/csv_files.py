"""Read and write CSV with headers, preserving nulls, empty strings, surrounding whitespace, quotes and line breaks."""

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyworks.functions.names import column, deduplicate_names
from tallyworks.functions.text import comparable_text, parse_iso_date
from tallyworks.functions.typing_rules import narrowest_type
from tallyworks.sources.csv_fields import read_fields

_FIELD_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
_FILE_OPTIONS = {"header": "true", "encoding": "UTF-8", **_FIELD_OPTIONS}

# Spark always reads an unquoted empty field as null. It preserves "" only if nullValue is set to something else.
_UNUSED_NULL_MARKER = "\uffff\x00null\x00\uffff"

_CSV_TYPES = (
    NumericType,
    StringType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def prepare_for_csv(df: DataFrame) -> DataFrame:
    """Deduplicate column names and convert nested or binary values to strings for CSV output."""
    renamed_df = df.toDF(*deduplicate_names(df.columns))
    return renamed_df.select(
        *(
            (
                column(field.name)
                if isinstance(field.dataType, _CSV_TYPES)
                else comparable_text(field).alias(field.name)
            )
            for field in renamed_df.schema
        )
    )


def write_csv(df: DataFrame, path: str, *, line_end: str = "\n") -> None:
    """Write part files with headers to a new directory. If ``df`` is sorted, file names follow the sort order."""
    if line_end == "\n" or df.isEmpty():
        df.write.options(**_FILE_OPTIONS, lineSep=line_end).csv(path)
        return
    # Spark's CSV writer would also apply a non-LF line separator inside quoted values, so use the text writer.
    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator="").writerow(df.columns)
    header_line = header_buffer.getvalue()

    def prepend_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"record": [header_line]})
        yield from batches

    lines = df.select(to_csv(struct("*"), _FIELD_OPTIONS).alias("record"))
    lines.mapInArrow(prepend_header, "record string").write.option(
        "maxRecordsPerFile", 0
    ).text(path, lineSep=line_end)


def _typed(field: StructField) -> Column:
    raw_col = column(field.name)
    if field.dataType == StringType():
        return raw_col
    parsed_col = (
        parse_iso_date(raw_col)
        if field.dataType == DateType()
        else raw_col.try_cast(field.dataType)
    )
    error_message = concat(
        lit(f"The column {field.name} can't hold the value "), raw_col
    )
    return when(raw_col != "", coalesce(parsed_col, raise_error(error_message))).alias(
        field.name
    )


def _read_natively(
    spark: SparkSession, paths: list[str], schema: StructType, **options: str | bool
) -> DataFrame:
    reader = spark.read.schema(schema).options(
        **_FILE_OPTIONS, **options, nullValue=_UNUSED_NULL_MARKER
    )
    return reader.csv(paths, enforceSchema=False, mode="FAILFAST")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV feed with an explicit schema. A header or type mismatch fails the job that reads it.

    Records may end with LF or CRLF, quoted line breaks are preserved, and large files are read in parallel.
    If no value contains a line break, set ``line_breaks=False`` to skip the pass that finds record boundaries.
    """
    if not line_breaks:
        return _read_natively(spark, [path], schema)
    return read_fields(spark, path, schema.names).select(*map(_typed, schema))


def read_exported_csv(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read files written by ``write_csv`` with its default line separator.

    Each file was written by a single task, so it is also read by a single task.
    """
    return _read_natively(spark, paths, schema, multiLine=True, lineSep="\n")


def read_csv_inferred(
    spark: SparkSession, path: str, *, missing: str = ""
) -> DataFrame:
    """Read CSV files, inferring each column's type from all its values. ``missing`` is the null marker."""
    raw_df = read_fields(spark, path)
    cols = [
        when(~column(name).isin("", missing), column(name)) for name in raw_df.columns
    ]
    dtypes = raw_df.agg(*map(narrowest_type, cols)).first()
    return raw_df.select(
        *(
            col.cast(dtype).alias(name)
            for col, dtype, name in zip(cols, dtypes, raw_df.columns)
        )
    )

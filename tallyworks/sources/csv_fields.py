"""Read the fields of a CSV feed as raw strings, preserving values exactly."""

import csv
import io
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyworks.functions.names import deduplicate_names
from tallyworks.session import register_module_by_value
from tallyworks.sources.csv_splits import RecordChunk, parse_records
from tallyworks.sources.errors import SourceError
from tallyworks.sources.folders import open_file
from tallyworks.sources.stored_files import StoredFiles

# Non-data files created by writers and file managers: markers, checksums, attributes and incomplete output.
_METADATA_FILE_PATTERN = (
    r"_SUCCESS|_(started|committed)_\d+|_temporary|_spark_metadata"
    r"|\..*\.crc|\.(spark|hive)-staging.*|\.DS_Store|\._.*|.*\._COPYING_"
)

register_module_by_value(__name__)


def _parse(
    names: list[str], columns: list[str], stretch: RecordChunk
) -> Iterator[pa.RecordBatch]:
    file = unquote(stretch.file)
    if stretch.problem:
        raise ValueError(f"{file} has {stretch.problem}")
    # Prepend a newline so that Arrow doesn't interpret the leading bytes as a byte order mark.
    data = b"\n" + stretch.data
    read_opts = arrow_csv.ReadOptions(
        column_names=columns, block_size=len(data) + 1, use_threads=False
    )
    convert_opts = arrow_csv.ConvertOptions(
        column_types=dict.fromkeys(columns, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    try:
        table = arrow_csv.read_csv(
            pa.py_buffer(data),
            read_opts,
            arrow_csv.ParseOptions(newlines_in_values=True),
            convert_opts,
        )
    except pa.ArrowInvalid as error:
        raise ValueError(
            f"{file} can't be read from record {stretch.first_record} on: {error}"
        ) from None
    if stretch.first_record == 0:
        if (header := [values[0].as_py() or "" for values in table.columns]) != names:
            raise ValueError(f"{file} has the columns {header}, not {names}")
        table = table.slice(1)
    yield from table.to_batches()


def _read_first_header(files: StoredFiles, path: str) -> list[str]:
    for file_uri in sorted(files.sizes):
        with io.TextIOWrapper(
            open_file(files.spark, file_uri), "utf-8-sig", "replace", newline=""
        ) as stream:
            try:
                if header := next(filter(None, csv.reader(stream)), None):
                    return header
            except csv.Error as error:
                raise SourceError(
                    f"{file_uri} has no readable header: {error}"
                ) from error
    raise SourceError(f"{path} has no header")


def read_fields(
    spark: SparkSession, path: str, names: list[str] | None = None
) -> DataFrame:
    """Read a CSV file, or all files under a directory, into string columns.

    Every header must match ``names``, which defaults to the first header found. Unquoted empty fields are null, and
    quotes inside unquoted values are literal. Any other misplaced quote, a wrong field count or invalid UTF-8 fails the
    job that reads it.
    """
    files = StoredFiles.below(spark, path, ignored=_METADATA_FILE_PATTERN)
    names, block_bytes = (
        names or _read_first_header(files, path),
        files.even_block_bytes(),
    )
    columns = deduplicate_names(
        name or f"column_{position}" for position, name in enumerate(names, start=1)
    )
    schema = StructType([StructField(name, StringType()) for name in columns])
    has_split_files = any(size > block_bytes for size in files.sizes.values())
    return parse_records(
        files.lines(block_bytes),
        partial(_parse, names, columns),
        schema,
        any_cut=has_split_files,
    )

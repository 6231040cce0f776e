"""Parse uploaded CSV files into records. Single-block files are parsed in one task, larger files in parallel."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.session import register_module_by_value
from tallyworks.sources.csv_quotes import QuoteScanner
from tallyworks.sources.csv_splits import RecordChunk, parse_records
from tallyworks.sources.scratch import materialize
from tallyworks.uploads.delimited import BAD_QUOTING, EMPTY_FILE, NOT_UTF8, split_csv
from tallyworks.uploads.files import (
    to_record_batches,
    split_by_size,
    decode_files,
    file_key,
    read_upload_lines,
)

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "fields": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)

register_module_by_value(__name__)


def _parse_numbered_records(stretch: RecordChunk) -> Iterator[pa.RecordBatch]:
    error = stretch.problem and BAD_QUOTING
    try:
        stretch.data.decode()
    except UnicodeError:
        error = NOT_UTF8
    if error:
        yield from to_record_batches(
            [(stretch.file, None, None, error)], _RECORD_SCHEMA
        )
        return
    fields = QuoteScanner(stretch.data).fields().cast(pa.list_(pa.string()))
    file_keys = pa.repeat(stretch.file, len(fields))
    record_nos = stretch.first_record + np.arange(len(fields))
    yield pa.record_batch(
        [file_keys, record_nos, fields, pa.nulls(len(fields), pa.string())],
        schema=_RECORD_SCHEMA,
    )


def _split_in_blocks(files: DataFrame, key_cols: list[str]) -> DataFrame:
    """Parse large files by block. No task sees a whole file, so headers and file-level errors are joined afterwards."""
    records = materialize(
        parse_records(
            read_upload_lines(files),
            _parse_numbered_records,
            from_arrow_schema(_RECORD_SCHEMA),
        )
    )
    parse_results = (
        records.where("record_no = 0 OR problem IS NOT NULL")
        .groupBy("file")
        .agg(
            F.max("problem").alias("problem"),
            expr("IF(count(problem) = 0, max(fields), NULL) AS header"),
        )
    )
    file_metadata = files.select(file_key(files), *key_cols).join(
        parse_results, "file", "left"
    )
    error = coalesce("problem", when(isnull("header"), EMPTY_FILE))
    headers = materialize(file_metadata.withColumn("problem", error))
    data_rows = lookup_join(
        records.where("record_no > 0").drop("problem"),
        headers.where("problem IS NULL"),
        "file",
    )
    return union_by_name([headers.withColumn("record_no", lit(0)), data_rows]).drop(
        "file"
    )


def split_uploads(files: DataFrame, key_cols: list[str]) -> DataFrame:
    """Parse files into ``key_cols`` plus ``record_no``, ``header``, ``fields`` and ``problem`` (see ``split_csv``)."""
    small_files, large_files = split_by_size(files)
    schema = (
        "record_no bigint, header array<string>, fields array<string>, problem string"
    )
    records = decode_files(small_files.select(*key_cols, "content"), split_csv, schema)
    return (
        records
        if large_files.isEmpty()
        else union_by_name([records, _split_in_blocks(large_files, key_cols)])
    )

"""Read uploads as a DataFrame of files with ``file_id``, ``folder``, ``file_name`` and binary ``content`` columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    octet_length,
    regexp_replace,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.operators.joins import estimate_size_bytes, get_shuffle_partitions
from tallyworks.session import register_module_by_value
from tallyworks.sources.blocks import iter_blocks
from tallyworks.sources.literals import literal_rows
from tallyworks.sources.stored_files import (
    StoredFiles,
    split_into_blocks,
    max_block_bytes,
)
from tallyworks.sources.tables import open_tables

ROWS_PER_BATCH = 10_000
BLOCK_BYTES = 8 << 20

_BYTES_PER_TASK = 1 << 20

# Extra columns for files read directly from storage, so large ones can be read by byte range instead of via ``content``.
_FILE = "_stored_file"
_ADDRESS = "_stored_at"
_SIZE = "_stored_bytes"

register_module_by_value(__name__)


def open_uploads(
    spark: SparkSession, path: str, table: str = "uploaded_files"
) -> DataFrame:
    """Return ``table`` if it exists in ``path``, otherwise every file under ``path`` regardless of name or size.

    Standalone files are read on the executors, and only when a job needs their content.
    """
    tables = open_tables(spark, path)
    if table in tables:
        return tables[table]

    stored_files = StoredFiles.below(spark, path)
    files = stored_files.contents().toDF(_FILE, _ADDRESS, _SIZE, "content")
    if empty_files := [
        [address] for address, size in stored_files.sizes.items() if not size
    ]:
        files = files.union(
            literal_rows(spark, empty_files, "address string").selectExpr(
                "NULL", "address", "0L", "X''"
            )
        )
    return files.select(
        xxhash64(_ADDRESS).alias("file_id"),
        regexp_replace(_ADDRESS, r"/[^/]*\z", "").alias("folder"),
        substring_index(_ADDRESS, "/", -1).alias("file_name"),
        "*",
    )


def spread(df: DataFrame, files: DataFrame) -> DataFrame:
    """Repartition file splits round-robin. AQE would partition by size, which doesn't reflect their processing cost."""
    partitions_by_size = min(
        estimate_size_bytes(files) // _BYTES_PER_TASK, get_shuffle_partitions(files)
    )
    return df.repartition(
        max(partitions_by_size, files.sparkSession.sparkContext.defaultParallelism)
    )


def _block_bytes(files: DataFrame) -> int:
    return min(BLOCK_BYTES, max_block_bytes(files.sparkSession))


def file_size(files: DataFrame) -> Column:
    """Return each upload's size in bytes. Standalone files use metadata, so their content isn't read."""
    return col(_SIZE) if _SIZE in files.columns else octet_length("content")


def split_by_size(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split uploads into those that fit in one block and those that don't."""
    size = file_size(files)
    return files.where(size <= _block_bytes(files)), files.where(
        size > _block_bytes(files)
    )


def file_key(files: DataFrame) -> Column:
    """Return the key that identifies each upload in the output of ``read_upload_lines``."""
    return (
        col(_FILE) if _FILE in files.columns else col("file_id").cast("string")
    ).alias("file")


def read_upload_lines(files: DataFrame) -> DataFrame:
    """Read large uploads in the ``StoredFiles.lines`` format, in blocks distributed across the cluster.

    Standalone files are never fully loaded into memory. The driver only collects their listing, as for any Spark scan.
    """
    if _FILE not in files.columns:
        return spread(
            split_into_blocks(
                files.select(file_key(files), "content"), _block_bytes(files)
            ),
            files,
        )
    sizes = dict(files.select(_ADDRESS, _SIZE).collect())
    return StoredFiles(files.sparkSession, sizes, roots=sizes).lines(
        _block_bytes(files)
    )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, ROWS_PER_BATCH):
        yield pa.record_batch([list(values) for values in zip(*chunk)], schema=schema)


def map_blocks(
    lines: DataFrame,
    parse_block: Callable[[dict, bytes], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Apply ``parse_block`` to each block from ``read_upload_lines``, prefixing its rows with ``file`` and ``block``."""
    schema = StructType.fromDDL(f"file string, block bigint, {columns}")
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, chunks in iter_blocks(batches):
            rows = parse_block(block, b"".join(chunks))
            yield from to_record_batches(
                ((block["file"], block["block"], *row) for row in rows), arrow_schema
            )

    return lines.mapInArrow(parse_partition, schema)


def decode_files(
    files: DataFrame,
    decode: Callable[..., Iterable[tuple]],
    columns: str,
    inputs: Sequence[str] = ("content",),
) -> DataFrame:
    """Replace each file's ``inputs`` columns with the rows that ``decode`` produces, whose schema is ``columns``.

    The remaining columns are copied to every output row. Rows are streamed in batches as the executors decode the files.
    """
    passthrough_fields = [field for field in files.schema if field.name not in inputs]
    schema = StructType(passthrough_fields + StructType.fromDDL(columns).fields)
    arrow_schema = to_arrow_schema(schema)
    offset = len(passthrough_fields)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(values.to_pylist() for values in batch.columns))
        )
        yield from to_record_batches(
            (
                row[:offset] + decoded
                for row in rows
                for decoded in decode(*row[offset:])
            ),
            arrow_schema,
        )

    return files.select(
        *(field.name for field in passthrough_fields), *inputs
    ).mapInArrow(decode_partition, schema)

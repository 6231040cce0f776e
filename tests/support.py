"""Test helpers for building small tables and comparing results with each other and with DuckDB."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tallyworks.sources.schemas import SCHEMAS

UPLOAD_SCHEMA = "file_id bigint, folder string, file_name string, content binary"

# Exception types raised by a Spark action when its tasks fail.
JOB_FAILURE = (Py4JJavaError, PySparkException)


def data_folder(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2025-01-01."""
    return date(2025, 1, 1) + timedelta(days=offset)


def _arrow_table(schema: StructType, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    records = [
        dict(row if isinstance(row, Mapping) else zip(schema.names, row, strict=True))
        for row in rows
    ]
    for record in records:
        assert set(record) <= set(schema.names), record
        for field in schema:
            if (
                isinstance(field.dataType, DecimalType)
                and record.get(field.name) is not None
            ):
                record[field.name] = Decimal(str(record[field.name]))
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame whose schema is given as a DDL string or a source table name.

    Each row is a tuple or a mapping. Columns missing from a mapping are null.
    """
    parsed_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_arrow_table(parsed_schema, rows), parsed_schema)


def make_uploads_df(spark: SparkSession, *files: tuple[str, str, bytes]) -> DataFrame:
    """Create an uploads DataFrame from (folder, name, content) tuples, with file IDs starting at 0."""
    return make_df(
        spark, UPLOAD_SCHEMA, [(file_id, *file) for file_id, file in enumerate(files)]
    )


def write_parquet(path: Path, schema: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Write rows to a Parquet file. Accepts the same schema and row formats as ``make_df``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(SCHEMAS.get(schema) or StructType.fromDDL(schema), rows), path
    )


def tuples(rows: DataFrame, *names: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and optionally selecting the named columns."""
    return [tuple(row) for row in (rows.select(*names) if names else rows).collect()]


def by_key(rows: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a dict mapping ``key_col`` to ``value_col``. Keys must be unique."""
    pairs = tuples(rows, key_col, value_col)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    The tolerance for doubles only allows for rounding error caused by a different summation order.
    """
    left, right = (
        sorted(
            tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(left) == len(
        right
    ), f"{len(left)} rows instead of {len(right)}: {left[:5]} and {right[:5]}"
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view named after the file."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()

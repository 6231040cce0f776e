"""Look up source tables by name and validate them before a job uses them."""

import os
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.session import run_concurrently, sized_session
from tallyworks.sources.csv_files import read_csv, read_csv_inferred
from tallyworks.sources.errors import MissingTable, SourceError
from tallyworks.sources.folders import Folder
from tallyworks.sources.schemas import DERIVED_COLUMNS, SCHEMAS, SHORT_FEED_NAMES
from tallyworks.sources.scratch import scratch_path
from tallyworks.sources.store import MANIFESTS, Tables, TableStore

_EXTENSIONS = (".parquet", ".csv")

# Estimated on-disk size of a narrow row. Wider rows count as several, which is appropriate for memory sizing.
_PARQUET_ROW_BYTES, _CSV_ROW_BYTES = 8, 50


class TableFolder(Mapping[str, DataFrame]):
    """Lazily opened tables backed by a directory's ``<name>.parquet`` and ``<name>.csv`` files or subdirectories."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(
            sorted(
                {
                    entry.rpartition(".")[0]
                    for entry in self._folder.entries()
                    if entry.endswith(_EXTENSIONS)
                }
            )
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def is_csv(self, name: str) -> bool:
        return self._find(name).endswith(".csv")

    def paths(self, name: str) -> list[str]:
        """Return a table's data paths."""
        return [self._find(name)]

    def _find(self, name: str) -> str:
        for entry in (
            f"{name}.parquet",
            f"{name}.csv",
            f"{SHORT_FEED_NAMES.get(name, name)}.csv",
        ):
            if self._folder.has(entry):
                return self._folder / entry
        raise MissingTable(name, self._folder.path)

    def _open(self, name: str) -> DataFrame:
        path = self._find(name)
        if path.endswith(".parquet"):
            return self._spark.read.parquet(path)
        if name in SCHEMAS:
            return read_csv(self._spark, path, SCHEMAS[name])
        return read_csv_inferred(self._spark, path, missing="NA")


def open_tables(spark: SparkSession, path: str | os.PathLike[str]) -> Tables:
    """Open the tables in a directory, which may be a ``TableStore`` or hold plain Parquet or CSV files."""
    return (
        TableStore(spark, path)
        if Folder(spark, path).has(MANIFESTS)
        else TableFolder(spark, path)
    )


def session_for(
    spark: SparkSession, path: str | os.PathLike[str], names: Iterable[str]
) -> SparkSession:
    """Return a ``sized_session`` for the named tables, estimating row counts from file sizes without reading data."""
    tables = open_tables(spark, path)
    estimated_rows = sum(
        Folder(spark, data_path).size()
        // (_CSV_ROW_BYTES if data_path.endswith(".csv") else _PARQUET_ROW_BYTES)
        for name in names
        for data_path in tables.paths(name)
    )
    return sized_session(spark, estimated_rows)


def _validate_table(
    tables: Tables, name: str, schema: StructType, allow_empty: bool
) -> DataFrame:
    actual_cols = [
        column
        for column in tables[name].columns
        if column not in DERIVED_COLUMNS.get(name, ())
    ]
    if actual_cols != schema.names:
        raise SourceError(
            f"The source {name} has the columns {actual_cols}, not {schema.names}"
        )
    if not allow_empty and tables[name].isEmpty():
        raise SourceError(f"The source {name} has no rows")
    return tables[name].to(schema)


def open_feeds(
    spark: SparkSession,
    path: str,
    schemas: Mapping[str, StructType],
    *,
    allow_empty: bool = False,
) -> dict[str, DataFrame]:
    """Open the declared tables for a single read. Raises if one is missing, is empty or has mismatched columns."""
    feeds = TableFolder(spark, path)
    checks = [
        partial(_validate_table, feeds, name, schema, allow_empty)
        for name, schema in schemas.items()
    ]
    return dict(zip(schemas, run_concurrently(spark, checks)))


def load_sources(
    spark: SparkSession,
    path: str,
    schemas: Mapping[str, StructType],
    *,
    allow_empty: bool = False,
) -> dict[str, DataFrame]:
    """Like ``open_feeds``, but for jobs that read their sources repeatedly: CSV is first staged as typed Parquet."""
    tables = open_tables(spark, path)

    def load_table(name: str) -> DataFrame:
        if not (isinstance(tables, TableFolder) and tables.is_csv(name)):
            return _validate_table(tables, name, schemas[name], allow_empty)
        (feed_df,) = open_feeds(
            spark, path, {name: schemas[name]}, allow_empty=allow_empty
        ).values()
        staging_path = scratch_path(spark, name)
        feed_df.write.parquet(staging_path)
        return spark.read.schema(feed_df.schema).parquet(staging_path)

    return dict(
        zip(
            schemas,
            run_concurrently(spark, [partial(load_table, name) for name in schemas]),
        )
    )

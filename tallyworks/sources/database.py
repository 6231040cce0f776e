"""Tables and views registered in the Spark catalog, accessible by name from any session.

Each table is bucketed and sorted by a key, so tables that share it are grouped and joined on it without a shuffle. Each
data file is also its own partition, identified by the last column, ``SEGMENT``. The catalog therefore tracks every
file's location, and a delete can atomically swap a file for its rewritten version. Tables are external: files are never
modified or deleted, and ``unused_folders`` lists what a retention job can clean up.

Spark reads each bucket in a single task. If key skew makes a bucket too large, the table is registered without
bucketing metadata, so its queries split the files and partially aggregate before a shuffle instead.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    pmod,
    spark_partition_id,
    substring_index,
    zeroifnull,
)

from tallyworks.functions.names import column, quoted
from tallyworks.operators.joins import semi_join_keys, lookup_join
from tallyworks.session import run_concurrently, temporary_settings
from tallyworks.sources.errors import MissingTable, SourceError
from tallyworks.sources.folders import Folder
from tallyworks.sources.scratch import materialize

SEGMENT = "segment"

SEGMENT_BYTES = 1 << 30
MIN_BUCKETS, MAX_BUCKETS = 8, 1 << 16

# A bucket is skewed if its row count exceeds both this threshold and twice the average per bucket.
MAX_UNEVEN_BUCKET_ROWS = 50_000_000

_STAGING_SUFFIX = "__draft"
_KEY = "tallyworks.key"
_BUCKETS = "tallyworks.buckets"


class Layout(NamedTuple):
    """Bucketing spec: rows are hashed by ``key`` into ``buckets``, with separate files per numeric ``period``."""

    key: str
    buckets: int
    period: Column | None = None

    @property
    def bucket(self) -> Column:
        return pmod(F.hash(column(self.key)), lit(self.buckets))


def choose_bucket_count(size: int) -> int:
    """Return a bucket count for ``size`` bytes, rounded up to a power of two so it is stable under modest growth."""
    return min(
        1 << (max(math.ceil(size / SEGMENT_BYTES), MIN_BUCKETS) - 1).bit_length(),
        MAX_BUCKETS,
    )


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _assign_segments(rows: DataFrame, layout: Layout) -> DataFrame:
    """Assign each row a ``<bucket>_<period>_<task>`` segment. Skewed buckets are split across several tasks."""
    if SEGMENT in map(str.lower, rows.columns):
        raise SourceError(f"A table in a database can't have a column named {SEGMENT}")
    period = lit(0) if layout.period is None else zeroifnull(layout.period)
    rebalanced_df = rows.withColumn(
        SEGMENT, concat_ws("_", layout.bucket, period)
    ).hint("rebalance", SEGMENT)
    return rebalanced_df.withColumn(
        SEGMENT, concat_ws("_", SEGMENT, spark_partition_id())
    )


def _stored_bucket() -> Column:
    return substring_index(SEGMENT, "_", 1)


class Database(Mapping[str, DataFrame]):
    """The tables and views of a database, created at ``location`` if missing. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark, self.name = spark, name
        location_clause = (
            f"LOCATION {_sql_literal(Folder(spark, location).uri)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {location_clause}")
        self._folder = Folder(
            spark,
            Folder(spark, location or spark.catalog.getDatabase(name).locationUri).uri,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if not self.spark.catalog.tableExists(self.qualified(name)):
            raise MissingTable(name, self.name)
        return self.spark.table(self.qualified(name)).drop(SEGMENT)

    def __iter__(self) -> Iterator[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return (
            row.tableName
            for row in tables
            if not (row.isTemporary or row.tableName.endswith(_STAGING_SUFFIX))
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def qualified(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(name)}"

    def kind(self, name: str) -> str | None:
        """Return the table type (``EXTERNAL``, ``MANAGED`` or ``VIEW``), or ``None`` if the table doesn't exist."""
        catalog = self.spark.catalog
        table = self.qualified(name)
        return catalog.getTable(table).tableType if catalog.tableExists(table) else None

    def layout(self, name: str) -> Layout | None:
        """Return a table's bucketing spec, or ``None`` if ``replace_tables`` didn't create the table."""
        property_rows = (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
            if self.kind(name)
            else []
        )
        properties = dict(property_rows)
        return (
            Layout(properties[_KEY], int(properties[_BUCKETS]))
            if _KEY in properties
            else None
        )

    def replace_tables(self, tables: Mapping[str, tuple[DataFrame, Layout]]) -> None:
        """Create or replace tables. All are staged first, so a failed load leaves the existing tables unchanged."""
        for name in tables:
            self._check_replaceable(name)
        with temporary_settings(
            self.spark,
            {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SEGMENT_BYTES)},
        ):
            run_concurrently(
                self.spark,
                [
                    partial(self._load_draft, name, *table)
                    for name, table in tables.items()
                ],
            )
        for name in tables:
            self._forget(name)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name + _STAGING_SUFFIX)} RENAME TO {self.qualified(name)}"
            )

    def replace_views(self, queries: Mapping[str, str]) -> None:
        """Create or replace views in order, substituting this database's name for ``{db}`` in each query."""
        for name, query in queries.items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query.format(db=quoted(self.name))}"
            )

    def delete_keys(self, name: str, keys: DataFrame) -> int:
        """Delete rows whose bucket key is in the single-column DataFrame ``keys`` and return the affected file count.

        Only the keys' buckets are scanned, and only files with a match are rewritten. Files are swapped one at a time,
        so an interrupted delete never loses or duplicates other rows, and a retry deletes the remaining matches.
        """
        table = self.qualified(name)
        layout = self.layout(name)
        if layout is None:
            raise SourceError(
                f"{self.name}.{name} is no table that is stored in buckets and segments"
            )
        df, (key_col,) = self.spark.table(table), map(column, keys.columns)
        keys_df = materialize(
            keys.select(
                key_col.try_cast(df.schema[layout.key].dataType).alias(layout.key)
            ).distinct()
        )
        buckets = [
            str(bucket)
            for (bucket,) in keys_df.select(layout.bucket).distinct().collect()
        ]
        pruned_df = df.filter(_stored_bucket().isin(buckets))
        affected = [
            segment
            for (segment,) in semi_join_keys(pruned_df, keys_df)
            .select(SEGMENT)
            .distinct()
            .collect()
        ]
        if not affected:
            return 0

        retained_df = lookup_join(
            df.filter(col(SEGMENT).isin(affected)), keys_df, layout.key, "anti"
        )
        repartitioned_df = retained_df.select(*map(column, df.columns)).repartition(
            len(affected), SEGMENT
        )
        output_dir = self._write_draft(name, repartitioned_df, layout)
        self._forget(name + _STAGING_SUFFIX)
        for segment in affected:
            spec = f"PARTITION ({SEGMENT} = {_sql_literal(segment)})"
            folder = f"{SEGMENT}={segment}"
            action = (
                f"{spec} SET LOCATION {_sql_literal(output_dir / folder)}"
                if output_dir.has(folder)
                else f"DROP {spec}"
            )
            self.spark.sql(f"ALTER TABLE {table} {action}")
        return len(affected)

    def unused_folders(self, name: str) -> list[str]:
        """List a table's superseded or uncommitted segment directories. Call only when no write is in progress."""
        referenced = {
            "/".join(unquote(file).split("/")[-4:-1])
            for file in self[name].inputFiles()
        }
        write_dirs = [f"{name}/{write_id}" for write_id in self._folder.entries(name)]
        segments = [
            f"{path}/{entry}"
            for path in write_dirs
            for entry in self._folder.entries(path)
            if entry != "_SUCCESS"
        ]
        return [
            self._folder / segment for segment in segments if segment not in referenced
        ]

    def _write_draft(self, name: str, rows: DataFrame, layout: Layout) -> Folder:
        self._forget(name + _STAGING_SUFFIX)
        folder = Folder(self.spark, self._folder / f"{name}/{uuid4().hex[:12]}")
        writer = (
            rows.write.partitionBy(SEGMENT)
            .bucketBy(layout.buckets, layout.key)
            .sortBy(layout.key)
        )
        writer.saveAsTable(
            self.qualified(name + _STAGING_SUFFIX), "parquet", path=folder.path
        )
        return folder

    def _load_draft(self, name: str, rows: DataFrame, layout: Layout) -> None:
        folder = self._write_draft(name, _assign_segments(rows, layout), layout)
        staging_table = self.qualified(name + _STAGING_SUFFIX)
        staged_df = self.spark.table(staging_table)
        max_rows, total_rows = (
            staged_df.groupBy(_stored_bucket())
            .count()
            .agg(F.max("count"), F.sum("count"))
            .first()
        )
        if total_rows and max_rows > max(
            MAX_UNEVEN_BUCKET_ROWS, 2 * total_rows / layout.buckets
        ):
            self._forget(name + _STAGING_SUFFIX)
            storage_clause = f"USING parquet PARTITIONED BY ({SEGMENT}) LOCATION {_sql_literal(folder.path)}"
            self.spark.sql(
                f"CREATE TABLE {staging_table} ({staged_df.schema.toDDL()}) {storage_clause}"
            )
            self.spark.catalog.recoverPartitions(staging_table)
        properties = (
            f"'{_KEY}' = {_sql_literal(layout.key)}, '{_BUCKETS}' = {layout.buckets}"
        )
        self.spark.sql(f"ALTER TABLE {staging_table} SET TBLPROPERTIES ({properties})")

    def _check_replaceable(self, name: str) -> None:
        """Raise if the table exists and isn't external, since dropping a managed table would delete its files."""
        if self.kind(name) not in (None, "EXTERNAL"):
            raise SourceError(
                f"{self.name}.{name} exists and is no external table, so it isn't replaced"
            )

    def _forget(self, name: str) -> None:
        self._check_replaceable(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

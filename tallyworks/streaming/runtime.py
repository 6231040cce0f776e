"""Shared streaming utilities for reading file sources and incrementally updating stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.joins import semi_join_keys
from tallyworks.sources.folders import Folder
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.store import TableStore

COMPACT_AFTER_BATCHES = 8


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet directory as a stream, using the source table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def follow(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that resumes from its checkpoint in ``output_dir``. ``write_batch`` must be idempotent.

    With a ``trigger_interval`` such as ``"1 minute"`` it keeps running; otherwise it processes available data and stops.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    triggered = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered.foreachBatch(write_batch).start()


@contextmanager
def computed_once_per_batch(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch while it is written and unpersist it on exit. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def compact_appends(
    store: TableStore, table: str, batch_count: int, fan_in: int = COMPACT_AFTER_BATCHES
) -> None:
    """Apply tiered compaction to a table that gains one directory per micro-batch.

    The directory count is capped at the digit sum of ``batch_count`` in base ``fan_in``, so both it and write
    amplification grow only logarithmically with the number of batches.
    """
    max_dirs = 0
    while batch_count:
        batch_count, digit = divmod(batch_count, fan_in)
        max_dirs += digit
    if (excess_dirs := len(store.paths(table)) - max_dirs) > 0:
        store.merge_newest(table, excess_dirs + 1)


@dataclass
class KeyedTable:
    """A merge-on-read table with one current row per key, stored as runs sorted by key.

    Each batch appends its changed rows as a new run and reads take the latest version of each key, so replays are
    idempotent. A run is compacted with newer runs only once they total ``growth`` times its size in bytes. This keeps
    write amplification low regardless of table size or how a batch's keys are distributed.
    """

    store: TableStore
    name: str
    key: Sequence[str]
    growth: float = 3

    def upsert(self, changes: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``changes``."""
        with computed_once_per_batch(
            changes.withColumn("_version", lit(self.store.version).cast("bigint"))
        ) as df:
            self.store.write(append={self.name: df.orderBy(*self.key)})
        sizes = [
            Folder(self.store.spark, path).size()
            for path in self.store.paths(self.name)
        ]
        if compactable_runs := [
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= self.growth * size
        ]:
            run_count = len(sizes) - compactable_runs[0]
            self.store.merge_newest(
                self.name,
                run_count,
                lambda merged: self._newest(merged).orderBy(*self.key),
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.store[self.name]).drop("_version")

    def read_changed(self, start_version: int) -> DataFrame:
        """Return the latest rows whose first key column matches a row upserted at or after ``start_version``.

        File statistics locate the upserts by store version, and the sorted runs allow data skipping on their keys.
        """
        all_versions = self.store[self.name]
        changed_keys = (
            all_versions.filter(col("_version") >= start_version)
            .select(self.key[0])
            .distinct()
        )
        return self._newest(semi_join_keys(all_versions, changed_keys)).drop("_version")

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.key))
        latest = df.groupBy(*self.key).agg(max_by(values, "_version").alias("_newest"))
        return latest.select(*self.key, "_newest.*")

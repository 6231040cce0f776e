"""A directory of named tables with atomic multi-table commits.

Overwriting a directory in place leaves a partial table if the job fails. Instead, Spark writes new rows to new
subdirectories, and a small versioned manifest then records which ones make up each table. Readers use the latest
manifest, so they never see uncommitted data. Nothing is deleted; a retention job can clean up ``unused_folders`` and
``unused_files``.
"""

import json
import os
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tallyworks.functions.names import column, quoted
from tallyworks.operators.joins import union_by_name
from tallyworks.session import run_concurrently
from tallyworks.sources.csv_files import read_exported_csv, write_csv
from tallyworks.sources.errors import MissingTable
from tallyworks.sources.folders import Folder

MANIFESTS = "_manifests"
PARTITION = "store_partition_label"

Tables = Mapping[str, DataFrame]


class Batch(NamedTuple):
    """Idempotency key for a write: a delivery ID, or a stream name and its increasing batch number."""

    source: str
    number: int = 0


class _ManifestEntry(NamedTuple):
    """Manifest metadata for one table. A partially rewritten directory is listed as its remaining files."""

    is_csv: bool
    schema: dict
    folders: list[str]
    rows_written: int


def _parse_partition(folder: str) -> str:
    return folder.partition(f"/{PARTITION}=")[2].partition("/")[0]


def _get_write_dir(path: str) -> str:
    return "/".join(path.split("/")[:2])


class TableStore(Mapping[str, DataFrame]):
    """A snapshot of a directory's tables at open time, plus this instance's writes. Supports a single writer only."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.version = self._newest_version()
        manifest = (
            json.loads(self._folder.read_text(self._manifest_name(self.version)))
            if self.version
            else {}
        )
        self._entries = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self._batches: dict[str, int] = manifest.get("batches", {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTable(name, self._folder.path)
        return self._read(self._entries[name], self._entries[name].folders)

    def __contains__(self, name: object) -> bool:
        return name in self._entries

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __len__(self) -> int:
        return len(self._entries)

    def partitions(
        self, name: str, labels: Collection[str], spark: SparkSession | None = None
    ) -> DataFrame:
        """Read the given partitions of a table written with a ``PARTITION`` column, using ``spark`` if provided."""
        entry = self._entries[name]
        return self._read(
            entry,
            [folder for folder in entry.folders if _parse_partition(folder) in labels],
            spark,
        )

    def paths(self, name: str) -> list[str]:
        """Return a table's current data paths."""
        if name not in self:
            raise MissingTable(name, self._folder.path)
        return [self._folder / folder for folder in self._entries[name].folders]

    def rows_written(self, name: str) -> int:
        """Return the row count of the latest write to a table. After a ``replace``, this is the table's total."""
        return self._entries[name].rows_written

    def has_applied(self, batch: Batch) -> bool:
        return self._batches.get(batch.source, -1) >= batch.number

    def create_views(self) -> None:
        """Register every table as a temporary view."""
        for name, df in self.items():
            df.createOrReplaceTempView(quoted(name))

    def write(
        self,
        *,
        replace: Tables | None = None,
        export: Tables | None = None,
        append: Tables | None = None,
        patch: Tables | None = None,
        drop: Collection[str] = (),
        batch: Batch | None = None,
    ) -> None:
        """Update several tables in one atomic commit, leaving all other tables unchanged.

        ``replace`` creates or replaces Parquet tables, ``export`` does the same as CSV with a header, and ``append``
        adds rows. ``patch`` overwrites only the partitions present in its ``PARTITION`` column, and ``drop`` removes
        tables from the manifest unless this commit also writes them. An already applied ``batch`` is skipped.
        """
        if batch and self.has_applied(batch):
            return
        tables_by_writer = {
            self._written: replace,
            self._exported: export,
            self._appended: append,
            self._patched: patch,
        }
        tasks = [
            (name, partial(writer, name, df))
            for writer, tables in tables_by_writer.items()
            for name, df in (tables or {}).items()
        ]
        names = [name for name, _ in tasks]
        if len(set(names)) < len(names):
            raise ValueError(f"A write can change each table only once: {names}")
        retained = {
            name: entry for name, entry in self._entries.items() if name not in drop
        }
        written = dict(
            zip(names, run_concurrently(self.spark, [task for _, task in tasks]))
        )
        self._commit(
            retained | written,
            self._batches | ({batch.source: batch.number} if batch else {}),
        )

    def merge_newest(
        self,
        name: str,
        count: int,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact an unpartitioned table's last ``count`` appends into one directory, with an optional transform."""
        entry = self._entries[name]
        merged = self._written(
            name, transform(self._read(entry, entry.folders[-count:])), entry.is_csv
        )
        compacted = entry._replace(folders=entry.folders[:-count] + merged.folders)
        self._commit(self._entries | {name: compacted}, self._batches)

    def files_with(
        self, name: str, key: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """List a table's files that contain any row passing ``row_filter``. Only the ``key`` column is read."""
        df, path_col = self[name], f"{key} file"
        key_paths_df = df.select(
            column(key), df.metadataColumn("_metadata")["file_path"].alias(path_col)
        )
        urls = row_filter(key_paths_df).select(column(path_col)).distinct().collect()
        return sorted(
            f"{name}/{unquote(url).rpartition(f'/{name}/')[2]}" for (url,) in urls
        )

    def rewrite_files(
        self,
        name: str,
        files: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``files``, as returned by ``files_with``, by applying ``transform``. All other files stay in use."""
        if not files:
            return
        entry = self._entries[name]
        files_by_partition = defaultdict(list)
        for file in files:
            files_by_partition[_parse_partition(file)].append(file)
        transformed = {
            label: transform(self._read(entry, paths))
            for label, paths in files_by_partition.items()
        }
        output_dfs = [transformed.pop("")] if "" in transformed else []
        if transformed:
            output_dfs.append(
                union_by_name(
                    df.withColumn(PARTITION, lit(unquote(label)))
                    for label, df in transformed.items()
                )
            )
        added = [self._written(name, df, entry.is_csv) for df in output_dfs]

        replaced = set(files)
        affected_dirs = {file.rpartition("/")[0] for file in files}
        existing = [
            path
            for folder in entry.folders
            for path in (
                self._files_in(folder) if folder in affected_dirs else [folder]
            )
        ]
        folders = [path for path in existing if path not in replaced] + [
            path for new in added for path in new.folders
        ]
        rewritten = entry._replace(
            folders=folders, rows_written=sum(new.rows_written for new in added)
        )
        self._commit(self._entries | {name: rewritten}, self._batches)

    def unused_files(self) -> list[str]:
        """List files superseded by a rewrite or patch whose write directory is still partly in use."""
        referenced = {
            path for entry in self._entries.values() for path in entry.folders
        }
        write_dirs = [
            Folder(self.spark, self._folder / folder)
            for folder in set(map(_get_write_dir, referenced))
        ]
        uris = (
            uri
            for folder in write_dirs
            for uri, _ in folder.files(lambda name: name.startswith(("_", ".")))
        )
        root = self._folder.uri + "/"
        files = (uri.removeprefix(root) for uri in uris)
        return sorted(
            self._folder / file
            for file in files
            if referenced.isdisjoint({file, file.rpartition("/")[0]})
        )

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or uncommitted writes. Call only when no write is in progress."""
        referenced = {
            _get_write_dir(folder)
            for entry in self._entries.values()
            for folder in entry.folders
        }
        write_dirs = [
            f"{name}/{write_id}"
            for name in self
            for write_id in self._folder.entries(name)
        ]
        return [
            self._folder / folder for folder in write_dirs if folder not in referenced
        ]

    def _files_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{entry}"
            for entry in self._folder.entries(folder)
            if entry.startswith("part-")
        ]

    def _commit(
        self, entries: dict[str, _ManifestEntry], batches: dict[str, int]
    ) -> None:
        manifest = {
            "tables": {name: entry._asdict() for name, entry in entries.items()},
            "batches": batches,
        }
        self._folder.create_text(
            self._manifest_name(self.version + 1), json.dumps(manifest)
        )
        self.version, self._entries, self._batches = self.version + 1, entries, batches

    @staticmethod
    def _manifest_name(version: int) -> str:
        return f"{MANIFESTS}/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest manifest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._folder.has(self._manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _read(
        self,
        entry: _ManifestEntry,
        folders: list[str],
        spark: SparkSession | None = None,
    ) -> DataFrame:
        spark = spark or self.spark
        schema = StructType.fromJson(entry.schema)
        paths = [self._folder / folder for folder in folders]
        if entry.is_csv:
            return read_exported_csv(spark, paths, schema)
        return spark.read.schema(schema).parquet(*paths)

    def _written(
        self, name: str, df: DataFrame, is_csv: bool = False
    ) -> _ManifestEntry:
        if not name.isidentifier():
            raise ValueError(
                f"A table name may hold only letters, digits and underscores: {name!r}"
            )
        folders = [folder := f"{name}/{self.version + 1:010d}-{uuid4().hex[:12]}"]
        observation = Observation()
        observed_df = df.observe(observation, expr("count(*) AS rows"))
        if is_csv:
            write_csv(observed_df, self._folder / folder)
        elif PARTITION in df.columns:
            observed_df.write.parquet(self._folder / folder, partitionBy=PARTITION)
            folders = [
                f"{folder}/{entry}"
                for entry in self._folder.entries(folder)
                if entry.startswith(PARTITION)
            ]
        else:
            observed_df.write.parquet(self._folder / folder)
        return _ManifestEntry(
            is_csv,
            df.drop(PARTITION).schema.jsonValue(),
            folders,
            observation.get["rows"],
        )

    def _exported(self, name: str, df: DataFrame) -> _ManifestEntry:
        return self._written(name, df, is_csv=True)

    def _appended(self, name: str, df: DataFrame) -> _ManifestEntry:
        if name not in self:
            return self._written(name, df)
        current = self._entries[name]
        added = self._written(
            name,
            self._conformed(name, df, *{PARTITION} & set(df.columns)),
            current.is_csv,
        )
        return added._replace(folders=current.folders + added.folders)

    def _patched(self, name: str, df: DataFrame) -> _ManifestEntry:
        current = self._entries[name].folders if name in self else []
        if not all(map(_parse_partition, current)) or PARTITION not in df.columns:
            raise ValueError(
                f"Only a table that was always written by partition can be patched: {name}"
            )
        added = self._written(
            name, self._conformed(name, df, PARTITION) if name in self else df
        )
        replaced = set(map(_parse_partition, added.folders))
        return added._replace(
            folders=[path for path in current if _parse_partition(path) not in replaced]
            + added.folders
        )

    def _conformed(self, name: str, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Reorder and cast the columns of ``df`` to match the target table's schema."""
        schema = StructType.fromJson(self._entries[name].schema)
        if sorted(df.columns) != sorted([*schema.names, *extra_cols]):
            raise ValueError(f"{name} has the columns {schema.names}, not {df.columns}")
        return df.select(
            *(column(field.name).cast(field.dataType) for field in schema), *extra_cols
        )

"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def _application_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(
            spark, root
        ).create_temporary_subfolder("tallyworks")
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote within the context. It must not be read afterwards."""
    with Folder(spark, _application_folder(spark)).temporary_subfolder(
        "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Evaluate ``rows`` once by writing it to a scratch table and reading it back.

    Unlike caching, this truncates the lineage, allows column pruning and gives Spark accurate sizes for join planning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)

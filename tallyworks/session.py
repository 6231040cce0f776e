"""Spark sessions, and running independent Spark actions side by side."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from math import ceil
from threading import Lock
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# A narrow row takes about ten bytes in Parquet or in a shuffle, but over a hundred in a sort or a hash table.
TASK_BYTES = 16 * 2**20
TASK_ROWS = 1_000_000

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    # A full inventory run generates more classes than the 100 that Spark keeps compiled by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # HotSpot never compiles a method beyond this size, so wide projections run faster as several small ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression triples the time spent building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_companion_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Without ``master``, the cluster is the one ``spark-submit`` names."""
    builder = SparkSession.builder.appName("tallyworks").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _apply_settings(session: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    current = session.conf.getAll
    for key, value in settings.items():
        if current.get(key) != value:
            session.conf.set(key, value)
    return session


def derived_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """A session configured like ``spark`` except for ``settings``, which leaves the caller's own untouched."""
    return _apply_settings(spark.newSession(), {**spark.conf.getAll, **settings})


def sized_session(spark: SparkSession, rows: int = 0) -> SparkSession:
    """A ``derived_session`` for sorting or grouping about so many narrow rows, of which few share a key.

    More rows make more tasks, not larger ones, both where files are read and after a shuffle. Settings of ``spark``
    that ask for even smaller tasks stay.
    """
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        key: str(min(as_bytes(spark.conf.get(key)), TASK_BYTES)) for key in sizes
    }
    partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(rows / TASK_ROWS)
    )
    return derived_session(
        spark, settings | {"spark.sql.shuffle.partitions": str(partitions)}
    )


def companion_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Like ``derived_session``, but the same one on every call, so that all steps of a job share it."""
    if spark not in _companion_sessions:
        _companion_sessions[spark] = spark.newSession()
    session = _companion_sessions[spark]
    wanted = {**spark.conf.getAll, **settings}
    for key in session.conf.getAll.keys() - wanted.keys():
        session.conf.unset(key)
    return _apply_settings(session, wanted)


def to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The same rows as a DataFrame of another session. Files are still split as the one that opened them says."""
    nothing = spark.range(1).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in rows.schema)
    )
    return nothing.limit(0).union(rows)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Run the actions of a block under other settings, where their DataFrames already belong to this session."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Submit independent actions together, so that one job's last tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def computed_once(compute: Callable[[Any], T]) -> property:
    """A cached property that is computed only once even when concurrent actions ask for it at the same time."""
    name = compute.__name__

    @wraps(compute)
    def get(self: Any) -> T:
        state = vars(self)
        with state.setdefault(f"_{name}_lock", Lock()):
            if name not in state:
                state[name] = compute(self)
        return state[name]

    return property(get)


def register_module_by_value(module_name: str) -> None:
    """Send a module's functions along with the tasks that call them, so executors needn't have this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

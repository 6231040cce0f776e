"""Registry of streaming jobs and the entry point that runs them against a source directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks.sources.tables import open_tables
from tallyworks.streaming import orders, stock
from tallyworks.streaming.runtime import read_stream


class StreamJob(NamedTuple):
    """A job's start function, output reader and input tables. ``start`` takes streaming inputs before static ones."""

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    streamed: tuple[str, ...]
    static: tuple[str, ...] = ()


JOBS = {
    "positions": StreamJob(
        stock.follow_positions,
        stock.current_positions,
        ("inventory_snapshot",),
        ("product_master",),
    ),
    "variance-alerts": StreamJob(
        stock.follow_variance_alerts, stock.variance_alerts, ("inventory_snapshot",)
    ),
    "daily-movements": StreamJob(
        stock.follow_daily_movements, stock.daily_movements, ("stock_transactions",)
    ),
    "open-balances": StreamJob(
        orders.follow_balances, orders.open_balances, ("sales_orders", "cash_receipts")
    ),
    "order-quality": StreamJob(
        orders.follow_order_quality,
        orders.order_verdicts,
        ("demand_orders",),
        ("product_master",),
    ),
}


def run_stream(
    spark: SparkSession,
    name: str,
    source_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job over all available input files and return its output table.

    Input is read from ``<source_dir>/<table>.parquet``. If ``every`` sets a trigger interval, it runs until stopped.
    """
    job = JOBS[name]
    tables = open_tables(spark, source_dir)
    streams = [
        read_stream(spark, f"{source_dir}/{table}.parquet", table)
        for table in job.streamed
    ]
    job.start(
        *streams, *(tables[table] for table in job.static), output_dir, every
    ).awaitTermination()
    return job.read(spark, output_dir)

"""Load CSV feeds into stored, typed tables. Each load replaces all its tables atomically, so it is safe to rerun."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from tallyworks.finance.sales import with_economics
from tallyworks.functions.numbers import money_sum
from tallyworks.inventory.positions import (
    PAIR_KEYS,
    distinct_skus,
    incomplete_snapshot_reason,
)
from tallyworks.operators.joins import lookup_join, combine_summaries
from tallyworks.session import to_session
from tallyworks.sources.literals import literal_rows
from tallyworks.sources.schemas import FINANCE_SCHEMAS, INVENTORY_SCHEMAS
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Tables, TableStore
from tallyworks.sources.tables import open_feeds, session_for

QUARANTINE_TABLE = "quarantined_snapshots"

log = logging.getLogger(__name__)


def _build_feed_metrics(feed: DataFrame) -> list[Column]:
    """Build the metrics observed while reading a feed, so its sender can verify that nothing was lost or altered."""
    null_count = " + ".join(f"count_if({name} IS NULL)" for name in feed.columns)
    char_count = " + ".join(
        f"coalesce(sum(length({name})), 0)"
        for name, dtype in feed.dtypes
        if dtype == "string"
    )
    return [
        expr("count(*) AS rows"),
        expr(f"{null_count} AS null_cells"),
        expr(f"{char_count} AS text_chars"),
    ]


def split_valid_snapshots(
    snapshots: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into valid rows and invalid rows, the latter with a rejection ``reason``."""
    # Unknown SKUs are far fewer than known ones, so joining against them usually avoids shuffling the snapshots.
    unknown_skus = materialize(
        snapshots.select("sku").distinct().join(distinct_skus(products), "sku", "anti")
    )
    flagged = lookup_join(
        snapshots, unknown_skus.withColumn("reason", lit("unknown sku")), "sku", "left"
    )
    validated = flagged.select(
        *snapshots.columns,
        coalesce(incomplete_snapshot_reason(), "reason").alias("reason"),
    )
    return validated.filter("reason IS NULL").drop("reason"), validated.filter(
        "reason IS NOT NULL"
    )


def _cluster_by_bin(snapshots: DataFrame) -> DataFrame:
    """Cluster snapshots by bin (SKU and location) in date order, splitting skewed partitions.

    Feeds arrive ordered by date, so a task would see each bin once and gain nothing from partial aggregation. This
    one shuffle lets every downstream report reduce a bin to a few rows before its own shuffle.
    """
    return snapshots.hint("rebalance", *PAIR_KEYS).sortWithinPartitions(
        *PAIR_KEYS, "snapshot_date"
    )


def load_inventory(spark: SparkSession, feed_dir: str, output_dir: str) -> DataFrame:
    """Load the five inventory feeds, quarantine invalid snapshots, and return each feed's control totals."""
    observations = {name: Observation() for name in INVENTORY_SCHEMAS}
    # CSV parsing buffers no rows, so the scan keeps the caller's input splits. Only parsed rows need small tasks.
    sized_spark = session_for(spark, feed_dir, INVENTORY_SCHEMAS)
    tables = {
        name: to_session(sized_spark, feed).observe(
            observations[name], *_build_feed_metrics(feed)
        )
        for name, feed in open_feeds(spark, feed_dir, INVENTORY_SCHEMAS).items()
    }
    tables["product_master"] = materialize(tables["product_master"])
    valid_df, invalid_df = split_valid_snapshots(
        materialize(tables["inventory_snapshot"]), tables["product_master"]
    )
    store = TableStore(spark, output_dir)
    store.write(
        replace=tables
        | {
            "inventory_snapshot": _cluster_by_bin(valid_df),
            QUARANTINE_TABLE: invalid_df,
        }
    )

    totals = []
    for name, observation in observations.items():
        metrics = observation.get
        rows_loaded = store.rows_written(name)
        rows_quarantined = (
            store.rows_written(QUARANTINE_TABLE) if name == "inventory_snapshot" else 0
        )
        log.info(
            "%s: %d rows read, %d loaded, %d quarantined",
            name,
            metrics["rows"],
            rows_loaded,
            rows_quarantined,
        )
        totals.append(
            (
                name,
                metrics["rows"],
                rows_loaded,
                rows_quarantined,
                metrics["null_cells"],
                metrics["text_chars"],
            )
        )
    return literal_rows(
        spark,
        totals,
        "source string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint, null_cells bigint,"
        " text_chars bigint",
    )


def compute_finance_control_totals(tables: Tables) -> DataFrame:
    """Return one row with each finance table's row count, total revenue and total cash received."""
    totals = combine_summaries(
        tables["sales_orders"].agg(
            expr("count(*) AS sales_order_count"),
            money_sum("revenue").alias("total_revenue"),
        ),
        tables["cash_receipts"].agg(
            expr("count(*) AS receipt_count"),
            money_sum("cash_received").alias("total_cash_received"),
        ),
        tables["operating_expenses"].selectExpr("count(*) AS expense_count"),
    )
    return totals.select(
        "sales_order_count",
        "receipt_count",
        "expense_count",
        "total_revenue",
        "total_cash_received",
    )


def load_finance(spark: SparkSession, feed_dir: str, output_dir: str) -> DataFrame:
    """Load the three finance feeds, adding derived sales metrics, and return control totals for the stored tables."""
    tables = open_feeds(spark, feed_dir, FINANCE_SCHEMAS, allow_empty=True)
    store = TableStore(spark, output_dir)
    store.write(
        replace=tables | {"sales_orders": with_economics(tables["sales_orders"])}
    )
    return compute_finance_control_totals(store)

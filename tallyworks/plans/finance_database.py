"""Load the finance feeds into a catalog database for analysts, with three tables and four report views."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, year

from tallyworks.finance.receivables import DEFAULT_AS_OF
from tallyworks.finance.sales import with_economics
from tallyworks.finance.stored_views import build_view_queries
from tallyworks.functions.numbers import MONEY_TYPE, money_sum
from tallyworks.operators.joins import union_by_name
from tallyworks.session import run_concurrently, derived_session
from tallyworks.sources.database import Database, Layout, choose_bucket_count
from tallyworks.sources.folders import Folder
from tallyworks.sources.literals import literal_rows
from tallyworks.sources.schemas import FINANCE_SCHEMAS
from tallyworks.sources.scratch import materialize
from tallyworks.sources.tables import open_feeds

# Each table's bucket key and date column. Sales and receipts are co-bucketed, and each year has separate files.
KEY_AND_DATE_COLUMNS = {
    "sales_orders": ("order_id", "order_date"),
    "cash_receipts": ("order_id", "receipt_date"),
    "operating_expenses": ("expense_id", "expense_date"),
}

CONTROL_COLUMNS = {
    "sales_orders": "revenue",
    "cash_receipts": "cash_received",
    "operating_expenses": "amount",
    "monthly_financial_summary": "revenue",
    "product_performance": "gross_profit",
    "cash_flow_summary": "operating_cash_flow",
    "receivables_aging": "remaining_balance",
}

log = logging.getLogger(__name__)


def load_feeds(
    database: Database,
    feed_dir: str,
    as_of: date = DEFAULT_AS_OF,
    buckets: int | None = None,
) -> None:
    """Create or replace the tables, with derived sales metrics, and the views, which age balances at ``as_of``.

    By default the first load derives ``buckets`` from the feed size, and later loads reuse that count because sessions
    cache it. After changing it, every session that has read a table must run ``REFRESH TABLE``.
    """
    feeds = open_feeds(database.spark, feed_dir, FINANCE_SCHEMAS, allow_empty=True)
    feeds["sales_orders"] = with_economics(feeds["sales_orders"])
    existing = database.layout("sales_orders")
    buckets = buckets or (
        existing.buckets
        if existing
        else choose_bucket_count(Folder(database.spark, feed_dir).size())
    )
    database.replace_tables(
        {
            name: (feeds[name], Layout(key, buckets, year(date_col)))
            for name, (key, date_col) in KEY_AND_DATE_COLUMNS.items()
        }
    )
    database.replace_views(build_view_queries(as_of))


def withdraw_orders(database: Database, order_ids: DataFrame) -> None:
    """Delete all sales lines and receipts for ``order_ids``, a one-column DataFrame that may query those tables."""
    # Delete sales last so that, after an interruption, such a query still finds the orders whose receipts remain.
    materialized_ids = materialize(order_ids.toDF("order_id"))
    for name in ("cash_receipts", "sales_orders"):
        log.info(
            "Withdrew orders from %d files of %s",
            database.delete_keys(name, materialized_ids),
            name,
        )


def compute_control_totals(database: Database) -> DataFrame:
    """Return the current row count and control total of each table and view, resolved by name in a new session."""
    session = derived_session(database.spark, {})
    session.catalog.setCurrentDatabase(database.name)

    def compute_totals(name: str, control_col: str) -> tuple:
        object_type = (
            "view" if session.catalog.getTable(name).tableType == "VIEW" else "table"
        )
        return (
            name,
            object_type,
            *session.table(name).agg(count("*"), money_sum(control_col)).first(),
        )

    totals = run_concurrently(
        session, [partial(compute_totals, *item) for item in CONTROL_COLUMNS.items()]
    )
    schema = (
        f"object_name string, kind string, row_count bigint, control_total {MONEY_TYPE}"
    )
    return literal_rows(database.spark, totals, schema)


def build_database(
    spark: SparkSession,
    feed_dir: str,
    name: str,
    withdrawn: DataFrame | None = None,
    location: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the finance tables and report views, delete any withdrawn orders, and return control totals per stage.

    Files are written to ``location``, which defaults to the database's directory. An interrupted run is safe to retry.
    """
    database = Database(spark, name, location)
    load_feeds(database, feed_dir, as_of)
    stage_totals = {"loaded": compute_control_totals(database)}
    if withdrawn is not None:
        withdraw_orders(database, withdrawn)
        stage_totals["corrected"] = compute_control_totals(database)
    return union_by_name(
        totals.select(lit(stage).alias("stage"), "*")
        for stage, totals in stage_totals.items()
    )

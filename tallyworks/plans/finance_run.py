"""End-to-end order-to-cash analysis."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tallyworks.finance.receivables import DEFAULT_AS_OF
from tallyworks.finance.sales import with_economics
from tallyworks.finance.views import create_report_views
from tallyworks.operators.ordering import preview
from tallyworks.plans.publishing import Report, publish
from tallyworks.sources.schemas import FINANCE_SCHEMAS
from tallyworks.sources.store import TableStore
from tallyworks.sources.tables import load_sources

PREVIEW_ROWS = {"monthly_financial_summary": 12, "receivables_aging": 10}

log = logging.getLogger(__name__)


def _log_previews(reports: TableStore) -> None:
    for name, row_count in PREVIEW_ROWS.items():
        preview_df = preview(reports[name], row_count)
        lines = [
            " | ".join(map(str, values))
            for values in (preview_df.columns, *preview_df.collect())
        ]
        log.info("The first rows of %s:\n%s", name, "\n".join(lines))


def export_reports(
    spark: SparkSession, source_dir: str, output_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the summary, product, cash flow and aging reports, and return their control totals.

    The typed tables and reports remain registered as temporary views in this session.
    """
    tables = load_sources(spark, source_dir, FINANCE_SCHEMAS, allow_empty=True)
    tables["sales_orders"] = with_economics(tables["sales_orders"])
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    views = create_report_views(tables, as_of)

    by_profit = views["product_performance"].orderBy(
        desc_nulls_last("gross_profit"), asc_nulls_last("product")
    )
    by_age = views["receivables_aging"].orderBy(
        desc_nulls_last("days_outstanding"), "order_id", "remaining_balance"
    )
    reports = {
        "monthly_financial_summary": Report(
            views["management_summary"].orderBy("month"), "revenue"
        ),
        "product_performance": Report(by_profit, "gross_profit"),
        "cash_flow_summary": Report(
            views["monthly_cash_flow"].orderBy("month"), "operating_cash_flow"
        ),
        "receivables_aging": Report(by_age, "remaining_balance"),
    }
    totals = publish(spark, reports, output_dir)
    _log_previews(TableStore(spark, output_dir))
    return totals

"""Entry points for the publishing jobs. Each reads a directory of source tables and returns a summary.

Without an ``output_dir``, a job's output is temporary and lasts only as long as the Spark application.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.numbers import decimals_to_doubles
from tallyworks.plans.action_reviews import (
    ASSIGNMENTS,
    Assignment,
    has_later_review,
    run_review,
)
from tallyworks.plans.finance_run import export_reports
from tallyworks.plans.inventory_runs import run_analysis, run_strict_analysis
from tallyworks.plans.management_package import PackageValidationError, release_package
from tallyworks.plans.requests import ReportRequest, run_requests
from tallyworks.plans.source_repair import repair_sources
from tallyworks.sources.schemas import INVENTORY_SCHEMAS
from tallyworks.sources.scratch import scratch_path
from tallyworks.sources.store import TableStore
from tallyworks.sources.tables import load_sources

# A sample batch. The third request is invalid on purpose, to show how a failure is reported.
SAMPLE_REQUESTS = (
    ReportRequest(
        "athlete_dashboard_refresh",
        {"years": [1990, 2014], "medal": "Gold", "season": "Winter"},
        "value",
    ),
    ReportRequest(
        "car_dashboard_refresh",
        {"manufacturers": ["Quarnex", "Brindlecar"]},
        "sales_in_thousands",
    ),
    ReportRequest("receivables_aging", {"as_of_date": "soon"}),
    ReportRequest(
        "patient_dashboard_refresh", {"sexes": [0], "chest_pains": [0, 3]}, "cases"
    ),
    ReportRequest(
        "receivables_aging", {"as_of_date": "2025-06-30"}, "days_outstanding"
    ),
)


def inventory_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six inventory reports and return each one's row count and control total."""
    return decimals_to_doubles(
        run_analysis(spark, data_dir, output_dir or scratch_path(spark, "inventory"))
    )


def inventory_strict_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the strict-mode queues and return their tier counts and grain checks against the sources."""
    return run_strict_analysis(
        spark, data_dir, output_dir or scratch_path(spark, "strict")
    )


def inventory_report_package(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the inventory ``reports``, release the management ``package`` if valid; return the validation result."""
    output_dir = output_dir or scratch_path(spark, "inventory")
    run_analysis(spark, data_dir, f"{output_dir}/reports")
    try:
        return release_package(
            spark, f"{output_dir}/reports", f"{output_dir}/package"
        ).as_row(spark)
    except PackageValidationError as error:
        return error.verdict.as_row(spark)


def action_tracker(
    spark: SparkSession,
    data_dir: str,
    days_back: Sequence[int] = (56, 28),
    assignments: Mapping[str, Assignment] = ASSIGNMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Track actions from reviews run at each ``days_back`` offset before the latest snapshot, then on its date."""
    tables = load_sources(spark, data_dir, INVENTORY_SCHEMAS, allow_empty=True)
    latest_date = (
        tables["inventory_snapshot"].selectExpr("max(snapshot_date)").first()[0]
        or date.today()
    )
    output_dir = output_dir or scratch_path(spark, "tracker")
    for review_date in sorted(latest_date - timedelta(days) for days in days_back):
        if not has_later_review(TableStore(spark, output_dir), review_date):
            run_review(tables, output_dir, review_date, assignments)
    return decimals_to_doubles(run_review(tables, output_dir, latest_date, assignments))


def finance_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four finance reports and return each one's row count and control total."""
    return decimals_to_doubles(
        export_reports(spark, data_dir, output_dir or scratch_path(spark, "finance"))
    )


def inventory_source_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inventory sources with one valid row per key and return row counts by source and outcome."""
    return repair_sources(
        spark, data_dir, output_dir or scratch_path(spark, "repaired")
    )


def report_request_run(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[ReportRequest] = SAMPLE_REQUESTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a batch of reports, each with its own filters, and return each one's status and control total."""
    return run_requests(
        spark, data_dir, output_dir or scratch_path(spark, "requests"), requests
    )

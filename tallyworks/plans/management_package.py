"""Validate the published inventory reports and release the management package. Those reports are the only input."""

from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyworks.inventory import counting, kpis, replenishment
from tallyworks.quality.checks import CHECK_COLUMNS, PASS
from tallyworks.session import run_concurrently
from tallyworks.sources.literals import literal_rows
from tallyworks.sources.store import TableStore

CHECKS_REPORT = "data_quality_checks"

REPORT_COLUMNS = {
    "kpi_summary": kpis.KPI_COLUMNS,
    "sku_replenishment_priorities": replenishment.QUEUE_COLUMNS,
    "sku_location_count_priorities": counting.QUEUE_COLUMNS,
    "location_variance_summary": counting.LOCATION_COLUMNS,
    "stockout_risk_report": replenishment.STOCKOUT_COLUMNS,
    CHECKS_REPORT: CHECK_COLUMNS,
}


@dataclass(frozen=True)
class ValidationResult:
    """The result of report validation: the failed quality checks and an error message for each invalid report."""

    checks_total: int
    failed_checks: list[str]
    damaged_reports: dict[str, str]

    @property
    def passed(self) -> bool:
        return not self.failed_checks and not self.damaged_reports

    def as_row(self, spark: SparkSession) -> DataFrame:
        checks_passed = self.checks_total - len(self.failed_checks)
        row = (
            self.checks_total,
            checks_passed,
            ",".join(self.failed_checks),
            self.passed,
        )
        return literal_rows(
            spark,
            [row],
            "checks_total bigint, checks_passed bigint, failed_checks string, published boolean",
        )


class PackageValidationError(Exception):
    """Raised when the reports fail validation. No package is written."""

    def __init__(self, verdict: ValidationResult):
        reasons = [f"check failed: {name}" for name in verdict.failed_checks]
        reasons += [
            f"report {name} {error}" for name, error in verdict.damaged_reports.items()
        ]
        super().__init__("The management package is blocked; " + "; ".join(reasons))
        self.verdict = verdict


def _find_report_error(reports: TableStore, name: str) -> str | None:
    if name not in reports:
        return "is missing"
    try:
        missing_columns = [
            column
            for column in REPORT_COLUMNS[name]
            if column not in reports[name].columns
        ]
        count = reports[name].count()
    except (PySparkException, Py4JJavaError):
        return "can't be read as it was written"
    if missing_columns:
        return f"lacks the columns {', '.join(missing_columns)}"
    return (
        None
        if count == reports.rows_written(name)
        else f"has {count} rows, not {reports.rows_written(name)}"
    )


def validate_reports(reports: TableStore) -> ValidationResult:
    """Verify that each report exists with its required columns and recorded row count, and that all checks passed."""
    errors = run_concurrently(
        reports.spark,
        [partial(_find_report_error, reports, name) for name in REPORT_COLUMNS],
    )
    report_errors = {
        name: error for name, error in zip(REPORT_COLUMNS, errors) if error
    }
    checks = (
        []
        if CHECKS_REPORT in report_errors
        else reports[CHECKS_REPORT].select("check_name", "status").collect()
    )
    return ValidationResult(
        len(checks),
        sorted(name for name, status in checks if status != PASS),
        report_errors,
    )


def release_package(
    spark: SparkSession, reports_dir: str, package_dir: str
) -> ValidationResult:
    """Overwrite the management package if the reports pass validation.

    Otherwise raise ``PackageValidationError`` and leave the existing package unchanged.
    """
    reports = TableStore(spark, reports_dir)
    validation_result = validate_reports(reports)
    if not validation_result.passed:
        raise PackageValidationError(validation_result)
    skus = reports["sku_replenishment_priorities"]
    bins = reports["sku_location_count_priorities"]
    package = {
        "kpi_cards": kpis.kpi_cards(reports["kpi_summary"]),
        "tier_distribution": kpis.tier_distribution(skus, bins),
        "stockout_report": reports["stockout_risk_report"].orderBy("priority_rank"),
        "top_count_priorities": counting.top_priorities(bins),
        "location_hotspots": counting.hotspots(reports["location_variance_summary"]),
    }
    TableStore(spark, package_dir).write(export=package)
    return validation_result

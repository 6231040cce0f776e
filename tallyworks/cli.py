"""Command-line interface with one subcommand per job, plus ``report`` to run any single report."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.catalogue import (
    resolve_report,
    convert,
    parameters,
    parse_setting,
    reports,
)
from tallyworks.finance.receivables import DEFAULT_AS_OF
from tallyworks.functions.names import quoted
from tallyworks.plans import (
    deliveries,
    feed_loads,
    finance_run,
    inventory_runs,
    management_package,
    table_edits,
)
from tallyworks.plans.action_reviews import run_review
from tallyworks.plans.finance_database import (
    build_database,
    compute_control_totals,
    withdraw_orders,
)
from tallyworks.plans.requests import ReportRequest, run_requests
from tallyworks.plans.source_repair import repair_sources
from tallyworks.session import build_session
from tallyworks.sources.csv_files import prepare_for_csv
from tallyworks.sources.database import Database
from tallyworks.sources.errors import RequestError, SourceError
from tallyworks.sources.folders import Folder
from tallyworks.sources.schemas import FINANCE_SCHEMAS, INVENTORY_SCHEMAS
from tallyworks.sources.store import TableStore
from tallyworks.sources.tables import load_sources, open_tables, session_for
from tallyworks.streaming import jobs as stream_jobs
from tallyworks.uploads import csv_tables, partner_tables, sql_console, workbooks
from tallyworks.uploads.files import open_uploads
from tallyworks.uploads.queries import PARTNER_FILES

log = logging.getLogger(__name__)


def _report(
    spark: SparkSession,
    name: str,
    source_dir: str,
    output_dir: str | None,
    settings: list[tuple[str, object]],
) -> DataFrame:
    """Compute one report under the slicers given with --set, and with --output-dir export it as CSV."""
    report, arguments = resolve_report(name, dict(settings))
    report_df = report(spark, source_dir, **arguments)
    if output_dir is None:
        return report_df
    store = TableStore(spark, output_dir)
    store.write(export={name: prepare_for_csv(report_df)})
    return store[name]


def _run_requests(
    spark: SparkSession, source_dir: str, output_dir: str, requests_file: str
) -> DataFrame:
    """Export the reports listed in a JSON file, each specified as {"report", "arguments", "control_column"}."""
    requests = convert(
        json.loads(Path(requests_file).read_bytes()), Sequence[ReportRequest]
    )
    return run_requests(spark, source_dir, output_dir, requests)


def _release_package(
    spark: SparkSession, reports_dir: str, package_dir: str
) -> DataFrame:
    """Release the management package if the published inventory reports pass validation."""
    return management_package.release_package(spark, reports_dir, package_dir).as_row(
        spark
    )


def _load_uploads(spark: SparkSession, upload_dir: str, output_dir: str) -> DataFrame:
    """Load uploaded CSV files into one stored table per file name."""
    return csv_tables.load_csv_uploads(
        open_uploads(spark, upload_dir), output_dir
    ).summary()


def _load_partner_files(
    spark: SparkSession, export_dir: str, output_dir: str
) -> DataFrame:
    """Load partner exports into one typed table per file name, normalizing encodings, dialects and date formats."""
    return partner_tables.load_partner_exports(
        open_uploads(spark, export_dir, PARTNER_FILES), output_dir
    ).summary()


def _withdraw_orders(spark: SparkSession, name: str, orders_file: str) -> DataFrame:
    """Delete sales and receipts from a finance database for the orders listed in a file, one per line."""
    if not spark.catalog.databaseExists(name):
        raise SourceError(f"There is no database named {name}")
    database = Database(spark, name)
    withdraw_orders(database, spark.read.text(orders_file).filter("value <> ''"))
    return compute_control_totals(database)


def _review_actions(
    spark: SparkSession, source_dir: str, tracker_dir: str, day: date
) -> DataFrame:
    """Run a point-in-time inventory review for the given day and update the stored action tracker."""
    tracker_df = run_review(
        load_sources(spark, source_dir, INVENTORY_SCHEMAS), tracker_dir, day
    )
    return tracker_df.filter("status <> 'closed'").orderBy(
        "target_date", "priority_rank"
    )


def _ingest_workbooks(
    spark: SparkSession, upload_dir: str, output_dir: str, files_dir: str | None
) -> DataFrame:
    """Store each sheet of the uploaded workbooks as CSV text, and export one file per sheet if --files-dir is given."""
    store = workbooks.ingest_workbooks(open_uploads(spark, upload_dir), output_dir)
    if files_dir:
        workbooks.export_sheet_files(store["sheet_lines"], files_dir)
    return store["sheets"]


def _sql(
    spark: SparkSession, source_dir: str, output_dir: str, statement: str
) -> DataFrame | None:
    """Run a SQL statement against the tables in a directory and export the result as CSV."""
    for name, df in open_tables(spark, source_dir).items():
        df.createOrReplaceTempView(quoted(name))
    export_store = TableStore(spark, output_dir)
    result = sql_console.run_statement(export_store, "result", statement)
    if result.status == sql_console.FAILED:
        raise SystemExit(result.error)
    return export_store["result"] if result.status == sql_console.EXPORTED else None


def _merge_snapshots(spark: SparkSession, delivery_dir: str, store_dir: str) -> None:
    """Merge snapshots from a delivery directory into the stored table. Each directory is applied only once."""
    spark = session_for(spark, delivery_dir, [deliveries.SNAPSHOTS_TABLE])
    snapshots_df = open_tables(spark, delivery_dir)[deliveries.SNAPSHOTS_TABLE]
    deliveries.merge_snapshots(
        TableStore(spark, store_dir), Folder(spark, delivery_dir).uri, snapshots_df
    )


def _refresh_cash_flow(
    spark: SparkSession, delivery_dir: str, store_dir: str
) -> DataFrame:
    """Update stored monthly cash flow from a delivery's finance tables. Each directory is applied only once."""
    store = TableStore(spark, store_dir)
    tables = open_tables(spark, delivery_dir)
    deliveries.refresh_cash_flow(
        store,
        Folder(spark, delivery_dir).uri,
        *(tables[name] for name in FINANCE_SCHEMAS),
    )
    return store[deliveries.CASH_FLOW_TABLE]


def _append_rows(
    spark: SparkSession, store_dir: str, table: str, rows_file: str
) -> DataFrame:
    """Append rows from a file (one JSON array of strings per line) to a stored table and show the rejected rows."""
    store = TableStore(spark, store_dir)
    input_df = spark.read.text(rows_file).selectExpr(
        "from_json(value, 'array<string>')"
    )
    table_edits.append_text_rows(store, table, input_df)
    return store[f"{table}_rejected"]


def _delete_keys(
    spark: SparkSession, store_dir: str, table: str, key: str, keys_file: str
) -> None:
    """Delete rows from a stored table by key, reading the key values from a file, one per line."""
    store = TableStore(spark, store_dir)
    keys_df = spark.read.text(keys_file).select(
        col("value").try_cast(store[table].schema[key].dataType)
    )
    table_edits.delete_keys(store, table, key, keys_df)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _describe_report(report: Callable) -> str:
    return _docstring_summary(report) + (
        f" [{', '.join(parameters(report))}]" if parameters(report) else ""
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Inventory and order-to-cash analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "list", help="List the reports and their parameters."
    ).set_defaults(job=None)

    def add_cmd(
        name: str, job: Callable, *arguments: str, names: Collection[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=_docstring_summary(job)
        )
        subparser.set_defaults(job=job)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help="one of %(choices)s"
            )
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    report = add_cmd("report", _report, "source_dir", names=reports())
    report.add_argument("--output-dir")
    report.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        type=parse_setting,
        metavar="NAME=VALUE",
    )
    add_cmd("run-requests", _run_requests, "source_dir", "output_dir", "requests_file")
    add_cmd("load-inventory", feed_loads.load_inventory, "feed_dir", "output_dir")
    add_cmd("repair-inventory", repair_sources, "source_dir", "output_dir")
    add_cmd(
        "analyze-inventory", inventory_runs.run_analysis, "source_dir", "output_dir"
    )
    add_cmd(
        "analyze-inventory-strict",
        inventory_runs.run_strict_analysis,
        "source_dir",
        "output_dir",
    )
    add_cmd("release-package", _release_package, "reports_dir", "package_dir")
    add_cmd("load-finance", feed_loads.load_finance, "feed_dir", "output_dir")
    export = add_cmd(
        "export-finance", finance_run.export_reports, "source_dir", "output_dir"
    )
    export.add_argument("--as-of", type=date.fromisoformat, default=DEFAULT_AS_OF)
    database = add_cmd("build-finance-database", build_database, "feed_dir", "name")
    database.add_argument("--location")
    database.add_argument("--as-of", type=date.fromisoformat, default=DEFAULT_AS_OF)
    add_cmd("withdraw-orders", _withdraw_orders, "name", "orders_file")
    add_cmd(
        "review-actions", _review_actions, "source_dir", "tracker_dir"
    ).add_argument("day", type=date.fromisoformat)
    add_cmd("load-partner-files", _load_partner_files, "export_dir", "output_dir")
    add_cmd("load-uploads", _load_uploads, "upload_dir", "output_dir")
    add_cmd(
        "ingest-workbooks", _ingest_workbooks, "upload_dir", "output_dir"
    ).add_argument("--files-dir")
    add_cmd("merge-snapshots", _merge_snapshots, "delivery_dir", "store_dir")
    add_cmd("refresh-cash-flow", _refresh_cash_flow, "delivery_dir", "store_dir")
    add_cmd("append-rows", _append_rows, "store_dir", "table", "rows_file")
    add_cmd("delete-keys", _delete_keys, "store_dir", "table", "key", "keys_file")
    follow = add_cmd(
        "follow",
        stream_jobs.run_stream,
        "source_dir",
        "output_dir",
        names=stream_jobs.JOBS,
    )
    follow.add_argument(
        "--every", help='keep running at an interval, such as "5 minutes"'
    )
    add_cmd("sql", _sql, "source_dir", "output_dir", "statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if its sources or settings are invalid or package validation fails."""
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    max_rows = arguments.pop("rows")
    if job is None:
        print(
            "\n".join(
                f"{name:32}{_describe_report(function)}"
                for name, function in reports().items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    try:
        result = job(SparkSession.getActiveSession() or build_session(), **arguments)
    except (
        SourceError,
        RequestError,
        management_package.PackageValidationError,
    ) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(max_rows, truncate=False)
    return 0

"""Run a batch of report requests, each with its own filters. A failed request doesn't block the others."""

import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, monotonically_increasing_id
from pyspark.sql.types import NumericType

from tallyworks.catalogue import resolve_report
from tallyworks.functions.names import column
from tallyworks.functions.numbers import stable_sum
from tallyworks.session import run_concurrently, derived_session
from tallyworks.sources.csv_files import prepare_for_csv
from tallyworks.sources.errors import RequestError, summarize_error
from tallyworks.sources.literals import literal_rows
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore

OK, FAILED = "ok", "failed"
REQUESTS_TABLE = "requests"

log = logging.getLogger(__name__)


class ReportRequest(NamedTuple):
    """A report's name, its arguments, and the numeric column whose sum lets consumers verify the export."""

    report: str
    arguments: Mapping[str, object] = MappingProxyType({})
    control_column: str | None = None


def result_name(request_no: int) -> str:
    return f"result_{request_no}"


def _try_run_request(
    spark: SparkSession, source_dir: str, request: ReportRequest
) -> DataFrame | str:
    """Run a request and return its materialized result, or an error message if it fails.

    Each request runs in a separate session because reports may create views.
    """
    try:
        report_fn, arguments = resolve_report(request.report, request.arguments)
        df = prepare_for_csv(
            report_fn(derived_session(spark, {}), source_dir, **arguments)
        )
        numeric_columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        if request.control_column not in (None, *numeric_columns):
            raise RequestError(
                f"{request.report} has no numeric column {request.control_column}"
            )
        return (
            materialize(df.withColumn("_place", monotonically_increasing_id()))
            .orderBy("_place")
            .drop("_place")
        )
    except Exception as error:
        log.warning(
            "The request for %s failed: %s", request.report, summarize_error(error)
        )
        return summarize_error(error)


def run_requests(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    requests: Sequence[ReportRequest],
) -> DataFrame:
    """Export each result as the CSV table ``result_<request_no>``; return its status, row count and control total.

    The ``requests`` table records every request's arguments and error message, if any. All tables replace the previous
    run's results in one atomic write.
    """
    outcomes = run_concurrently(
        spark,
        [partial(_try_run_request, spark, source_dir, request) for request in requests],
    )
    results, audit_log = {}, []
    for request_no, (request, outcome) in enumerate(zip(requests, outcomes), start=1):
        failed = isinstance(outcome, str)
        args_json = json.dumps(dict(request.arguments), default=str)
        audit_log.append(
            (
                request_no,
                request.report,
                FAILED if failed else OK,
                args_json,
                outcome if failed else None,
            )
        )
        if not failed:
            results[result_name(request_no)] = outcome

    base_ddl = "request_no int, report string, status string"
    store = TableStore(spark, output_dir)
    store.write(
        export=results
        | {
            REQUESTS_TABLE: literal_rows(
                spark, audit_log, f"{base_ddl}, arguments string, error string"
            )
        },
        drop=[name for name in store if name.startswith("result_")],
    )

    def summarize_export(request_no: int, request: ReportRequest) -> tuple:
        if result_name(request_no) not in results:
            return request_no, request.report, FAILED, None, None
        control = (
            lit(0.0)
            if request.control_column is None
            else column(request.control_column).cast("double")
        )
        return (
            request_no,
            request.report,
            OK,
            *store[result_name(request_no)]
            .agg(count("*"), stable_sum(control))
            .first(),
        )

    totals = run_concurrently(
        spark,
        [partial(summarize_export, *args) for args in enumerate(requests, start=1)],
    )
    return literal_rows(
        spark, totals, f"{base_ddl}, row_count bigint, control_total double"
    )

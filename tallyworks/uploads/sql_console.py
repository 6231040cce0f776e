"""Run user-supplied SQL against the loaded tables and views."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyworks.sources.csv_files import prepare_for_csv
from tallyworks.sources.errors import JOB_ERRORS, summarize_error
from tallyworks.sources.literals import literal_rows
from tallyworks.sources.store import TableStore

EXPORTED = "exported"
DONE = "done"
FAILED = "failed"


class StatementResult(NamedTuple):
    """The outcome of a SQL statement: exported, completed without a result set, or failed."""

    name: str
    statement: str
    status: str
    row_count: int | None = None
    column_count: int | None = None
    error: str | None = None


def run_statement(
    store: TableStore,
    name: str,
    statement: str,
    args: Mapping[str, object] | None = None,
) -> StatementResult:
    """Run a Spark SQL statement and export its result as the CSV table ``name``. On failure, any previous export is kept.

    The statement runs with the session's full privileges, so only accept SQL from trusted users.
    """
    try:
        result = store.spark.sql(statement, args=dict(args or {}))
        if not result.columns:
            return StatementResult(name, statement, DONE)
        store.write(export={name: prepare_for_csv(result)})
    except (*JOB_ERRORS, ValueError) as error:
        return StatementResult(name, statement, FAILED, error=summarize_error(error))
    return StatementResult(
        name, statement, EXPORTED, store.rows_written(name), len(result.columns)
    )


def run_script(store: TableStore, statements: Mapping[str, str]) -> DataFrame:
    """Run named statements in order, continuing after failures, and return their outcomes."""
    return literal_rows(
        store.spark,
        [
            run_statement(store, name, statement)
            for name, statement in statements.items()
        ],
        "name string, statement string, status string, row_count bigint, column_count int, error string",
    )

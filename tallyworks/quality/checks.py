"""Define and run data quality checks. All checks on a table are evaluated in a single pass."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

PASS, FAIL = "PASS", "FAIL"

CHECK_COLUMNS = ["check_name", "status", "records_affected", "details"]


class Check(NamedTuple):
    """A named rule that passes when ``affected`` is 0.

    ``affected`` is SQL that counts violations: an aggregate, or an expression over a single-row summary.
    """

    name: str
    affected: str
    details: str


def table_satisfies(name: str, condition: str, details: str) -> Check:
    """Build a table-level check that evaluates to 0 if the condition holds and 1 otherwise."""
    return Check(name, f"IF({condition}, 0, 1)", details)


def run_checks(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Evaluate the checks against ``df`` and return one row of ``CHECK_COLUMNS`` per check."""
    check_structs = [
        struct(
            lit(name),
            expr(f"CAST(coalesce({affected_sql}, 0) AS BIGINT)"),
            lit(details),
        )
        for name, affected_sql, details in checks
    ]
    result_df = df.select(inline(array(*check_structs))).toDF(
        "check_name", "records_affected", "details"
    )
    return result_df.withColumn(
        "status", expr(f"IF(records_affected = 0, '{PASS}', '{FAIL}')")
    ).select(CHECK_COLUMNS)

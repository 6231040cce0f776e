"""Publish a set of CSV reports atomically and compute control totals from the written files."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyworks.functions.numbers import money_sum
from tallyworks.operators.joins import union_by_name
from tallyworks.sources.store import TableStore

log = logging.getLogger(__name__)


class Report(NamedTuple):
    """A report's rows in output order, and the column to sum for its control total."""

    rows: DataFrame
    control_column: str


def publish(
    spark: SparkSession, reports: Mapping[str, Report], output_dir: str
) -> DataFrame:
    """Overwrite all reports atomically, then read them back and return each one's row count and control total."""
    store = TableStore(spark, output_dir)
    store.write(export={name: report.rows for name, report in reports.items()})
    for name in reports:
        log.info(
            "Published %s with %d rows in %s",
            name,
            store.rows_written(name),
            *store.paths(name)
        )
    return union_by_name(
        store[name].agg(
            lit(name).alias("report"),
            expr("count(*) AS row_count"),
            money_sum(report.control_column).alias("control_total"),
        )
        for name, report in reports.items()
    )

"""The full inventory data quality suite."""

from pyspark.sql import DataFrame

from tallyworks.inventory.analysis import InventoryAnalysis
from tallyworks.operators.joins import union_by_name
from tallyworks.quality.outputs import expected_queue_sizes, queue_checks
from tallyworks.quality.sources import Expectations, completeness_checks, rule_checks
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import materialize


def output_checks(analysis: InventoryAnalysis) -> DataFrame:
    """Run the queue checks on the same rows that the analysis would publish."""
    queues = analysis.build("replenishment_queue", "count_queue", "stockout_report")
    return queue_checks(expected_queue_sizes(analysis), *queues)


def quality_report(
    analysis: InventoryAnalysis, expected: Expectations = Expectations()
) -> DataFrame:
    """Return all source and output check results in one DataFrame. Invalid rows fail checks, never the job.

    Source checks run concurrently with building the queues.
    """
    actions = [
        lambda: materialize(completeness_checks(analysis.tables)),
        lambda: materialize(rule_checks(analysis.tables, expected)),
        lambda: output_checks(analysis),
    ]
    return union_by_name(run_concurrently(analysis.products.sparkSession, actions))

"""Entry points for the data quality reports. Each reads a directory of inventory source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.inventory.analysis import InventoryAnalysis
from tallyworks.quality import repairs, sources, suite
from tallyworks.sources.schemas import INVENTORY_SCHEMAS
from tallyworks.sources.scratch import scratch_path
from tallyworks.sources.store import TableStore
from tallyworks.sources.tables import open_tables, session_for


def dq_required_and_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source for null or blank values and duplicate keys."""
    spark = session_for(spark, data_dir, INVENTORY_SCHEMAS)
    return sources.completeness_checks(open_tables(spark, data_dir))


def dq_source_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the sources for unknown SKUs, invalid values, cost mismatches, and insufficient coverage or volume."""
    return sources.rule_checks(open_tables(spark, data_dir))


def dq_output_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the computed queues have the expected grain, tiers and columns."""
    return suite.output_checks(InventoryAnalysis(open_tables(spark, data_dir)))


def dq_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all inventory checks and write the results to ``data_quality_checks``, whether or not they pass."""
    spark = session_for(spark, data_dir, INVENTORY_SCHEMAS)
    store = TableStore(spark, output_dir or scratch_path(spark, "quality"))
    report_df = suite.quality_report(InventoryAnalysis(open_tables(spark, data_dir)))
    store.write(replace={"data_quality_checks": report_df})
    return store["data_quality_checks"]


def dq_orphan_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced SKUs that are missing from the product master, with a suggested correction."""
    return repairs.find_orphan_skus(open_tables(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each source, distinguishing exact duplicates from conflicting versions."""
    return repairs.find_all_duplicate_keys(open_tables(spark, data_dir))


def dq_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps between snapshots that exceed the bin's most common snapshot interval."""
    return repairs.find_snapshot_gaps(
        open_tables(spark, data_dir)["inventory_snapshot"]
    )


def book_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes in book stock that don't reconcile with the recorded stock movements."""
    spark = session_for(spark, data_dir, ["inventory_snapshot", "stock_transactions"])
    tables = open_tables(spark, data_dir)
    return repairs.unexplained_book_changes(
        tables["inventory_snapshot"], tables["stock_transactions"]
    )

"""Data quality checks on the computed queues, to catch invalid or implausible results before they are published."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from tallyworks.inventory.analysis import InventoryAnalysis
from tallyworks.inventory.policy import ACTION_TIERS, ROUTINE, TIERS
from tallyworks.operators.joins import combine_summaries
from tallyworks.quality.checks import Check, run_checks, table_satisfies

# Supply decisions are made per SKU, so column names in the bin-level count queue must not contain these keywords.
SUPPLY_KEYWORDS = ("stockout", "replenishment")

# Queue validation rules, evaluated against the metrics computed in queue_checks.
CHECKS = [
    table_satisfies(
        "replenishment_tier_reconciliation",
        "sku_tiered = sku_rows",
        "Every sku must have a tier.",
    ),
    table_satisfies(
        "replenishment_output_sku_grain",
        "sku_rows = queued_skus AND sku_rows = products",
        "The replenishment queue must hold each product exactly once.",
    ),
    table_satisfies(
        "replenishment_routine_majority",
        "2 * sku_routine > sku_rows",
        "Most skus should be Routine.",
    ),
    table_satisfies(
        "count_tier_reconciliation",
        "pair_tiered = pair_rows",
        "Every bin must have a tier.",
    ),
    table_satisfies(
        "count_output_all_sku_locations",
        "pair_rows = recorded_pairs",
        "The count queue must have a row for each sku and location in the snapshots.",
    ),
    table_satisfies(
        "count_routine_majority",
        "2 * pair_routine > pair_rows",
        "Most bins should be Routine.",
    ),
    table_satisfies(
        "count_queue_has_no_enterprise_stockout",
        "NOT mentions_supply",
        "The count queue must not carry supply decisions.",
    ),
    table_satisfies(
        "stockout_report_sku_grain",
        "repeated_stockouts = 0",
        "No sku may be reported short twice.",
    ),
    Check(
        "stockout_report_tier_filter",
        "not_urgent",
        "Only Critical and High skus may be reported short.",
    ),
]


def expected_queue_sizes(analysis: InventoryAnalysis) -> DataFrame:
    """Return one row with the expected queue row counts, ``products`` and ``recorded_pairs``, from the sources."""
    return combine_summaries(
        analysis.products.selectExpr("count(DISTINCT sku) AS products"),
        analysis.recorded_pairs.selectExpr("count(sku, location) AS recorded_pairs"),
    )


def _tier_counts(queue_df: DataFrame, tier_col: str, prefix: str) -> DataFrame:
    return queue_df.agg(
        count("*").alias(f"{prefix}_rows"),
        count_if(col(tier_col).isin(*TIERS)).alias(f"{prefix}_tiered"),
        count_if(col(tier_col) == ROUTINE).alias(f"{prefix}_routine"),
    )


def queue_checks(
    expected_sizes: DataFrame,
    sku_queue: DataFrame,
    count_queue: DataFrame,
    stockouts: DataFrame,
) -> DataFrame:
    """Validate the tiers, columns and grain of both queues and the stockout report, using ``expected_queue_sizes``."""
    is_urgent = col("replenishment_tier").isin(*ACTION_TIERS) & (
        col("action_flag") == "Y"
    )
    metrics_df = combine_summaries(
        expected_sizes,
        sku_queue.selectExpr("count(DISTINCT struct(sku)) AS queued_skus"),
        _tier_counts(sku_queue, "replenishment_tier", "sku"),
        _tier_counts(count_queue, "control_tier", "pair"),
        stockouts.agg(
            expr("count(*) - count(DISTINCT struct(sku)) AS repeated_stockouts"),
            (count("*") - count_if(is_urgent)).alias("not_urgent"),
        ),
    )
    has_supply_columns = any(
        keyword in name.lower()
        for name in count_queue.columns
        for keyword in SUPPLY_KEYWORDS
    )
    return run_checks(
        metrics_df.withColumn("mentions_supply", lit(has_supply_columns)), CHECKS
    )

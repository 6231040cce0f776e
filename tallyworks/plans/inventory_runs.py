"""End-to-end inventory analysis pipelines, in standard and strict mode."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, zeroifnull

from tallyworks.inventory.analysis import InventoryAnalysis
from tallyworks.inventory.kpis import tier_distribution
from tallyworks.inventory.movements import movement_mix
from tallyworks.inventory.policy import (
    ACTION_TIERS,
    TIERS,
    ControlPolicy,
    ReplenishmentPolicy,
)
from tallyworks.inventory.replenishment import sort_by_urgency
from tallyworks.operators.joins import combine_summaries, union_by_name
from tallyworks.operators.ordering import custom_sort_key
from tallyworks.plans.publishing import Report, publish
from tallyworks.quality.checks import FAIL, PASS
from tallyworks.quality.outputs import expected_queue_sizes
from tallyworks.quality.sources import Expectations
from tallyworks.quality.suite import quality_report
from tallyworks.session import run_concurrently
from tallyworks.sources.schemas import INVENTORY_SCHEMAS
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore
from tallyworks.sources.tables import load_sources, session_for

log = logging.getLogger(__name__)


def _log_source_counts(analysis: InventoryAnalysis) -> None:
    """Log source row counts. The snapshot count reuses an existing aggregate; the rest come from Parquet footers."""
    counts = {name: df.agg(F.count("*")) for name, df in analysis.tables.items()}
    counts["inventory_snapshot"] = analysis.recorded_pairs.agg(
        zeroifnull(F.sum("recorded_rows"))
    )
    for name, count in (
        combine_summaries(*(df.toDF(name) for name, df in counts.items()))
        .first()
        .asDict()
        .items()
    ):
        log.info("%s has %d rows", name, count)


def _log_tier_counts(analysis: InventoryAnalysis) -> None:
    for row in tier_distribution(
        analysis.replenishment_queue, analysis.count_queue
    ).collect():
        log.info("%s %s: %d", row.breakdown, row.label, row.records)


def run_analysis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    supply_policy: ReplenishmentPolicy = ReplenishmentPolicy(),
    control_policy: ControlPolicy = ControlPolicy(),
    expected: Expectations = Expectations(),
) -> DataFrame:
    """Publish both queues and the stockout, location, KPI and data quality reports; return their control totals.

    Failed quality checks don't block these reports. They block the management package instead.
    """
    spark = session_for(spark, source_dir, INVENTORY_SCHEMAS)
    analysis = InventoryAnalysis(
        load_sources(spark, source_dir, INVENTORY_SCHEMAS),
        supply_policy,
        control_policy,
    )
    jobs = [
        lambda: quality_report(analysis, expected),
        lambda: analysis.kpi_summary,
        lambda: analysis.location_summary,
    ]
    logging_jobs = [
        lambda: _log_source_counts(analysis),
        lambda: _log_tier_counts(analysis),
    ]
    checks, kpis, locations, *_ = run_concurrently(spark, jobs + logging_jobs)
    skus = analysis.replenishment_queue
    bins = analysis.count_queue
    stockouts = analysis.stockout_report
    reports = {
        "kpi_summary": Report(kpis, "metric_value"),
        "sku_replenishment_priorities": Report(
            skus.orderBy("priority_rank"), "adjustment_exposure"
        ),
        "sku_location_count_priorities": Report(
            bins.orderBy("priority_rank"), "location_adjustment_exposure"
        ),
        "location_variance_summary": Report(
            locations.orderBy("priority_rank"), "total_adjustment_value"
        ),
        "stockout_risk_report": Report(
            stockouts.orderBy("priority_rank"), "total_physical_qty"
        ),
        "data_quality_checks": Report(checks, "records_affected"),
    }
    return publish(spark, reports, output_dir)


def _count_by_tier(skus: DataFrame, bins: DataFrame) -> DataFrame:
    tiers_df = union_by_name(
        queue_df.selectExpr(f"'{tier_col}' AS section", f"{tier_col} AS item")
        for queue_df, tier_col in ((skus, "replenishment_tier"), (bins, "control_tier"))
    )
    return tiers_df.groupBy("section", "item").agg(expr("count(*) AS records"))


def _check_grain(expected: DataFrame, skus: DataFrame, bins: DataFrame) -> DataFrame:
    urgent = count_if(col("replenishment_tier").isin(*ACTION_TIERS)).alias("urgent")
    counts = combine_summaries(
        expected,
        skus.agg(expr("count(*) AS skus"), urgent),
        bins.selectExpr("count(*) AS bins"),
    )
    checks_sql = """stack(3,
        'sku_replenishment_queue_grain', skus, skus = products,
        'sku_location_count_queue_grain', bins, bins = recorded_pairs,
        'stockout_report_tier_filter', urgent, urgent > 0
    ) AS (item, records, passed)"""
    return counts.selectExpr(checks_sql).selectExpr(
        "'check' AS section",
        "item",
        "records",
        f"IF(passed, '{PASS}', '{FAIL}') AS status",
    )


def run_strict_analysis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    supply_policy: ReplenishmentPolicy = ReplenishmentPolicy(),
    control_policy: ControlPolicy = ControlPolicy(),
) -> DataFrame:
    """Write the strict-mode queues and reports; return tier counts and grain checks for the stored queues."""
    sources = load_sources(spark, source_dir, INVENTORY_SCHEMAS, allow_empty=True)
    analysis = InventoryAnalysis(sources, supply_policy, control_policy)
    _log_source_counts(analysis)
    skus, bins = analysis.build("strict_replenishment_queue", "strict_count_queue")
    bins = materialize(bins)
    store = TableStore(spark, output_dir)
    store.write(
        replace={"sku_replenishment_queue": skus, "sku_location_count_queue": bins},
        export={
            "tier_counts": _count_by_tier(skus, bins).orderBy(
                desc("section"), custom_sort_key(col("item"), TIERS)
            ),
            "urgent_skus": sort_by_urgency(skus),
            "operating_rates": analysis.operating_rates,
            "movement_mix": movement_mix(analysis.movements).orderBy(
                "transaction_type"
            ),
        },
    )
    stored_queues = store["sku_replenishment_queue"], store["sku_location_count_queue"]
    return union_by_name(
        [
            _count_by_tier(*stored_queues),
            _check_grain(expected_queue_sizes(analysis), *stored_queues),
        ]
    )

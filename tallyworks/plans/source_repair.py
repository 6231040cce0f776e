"""Validate and deduplicate the raw inventory sources, keeping one valid row per key and quarantining the rest."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    struct,
    trim,
    when,
)

from tallyworks.functions.text import ascii_upper
from tallyworks.inventory.analysis import InventoryAnalysis
from tallyworks.inventory.positions import distinct_skus
from tallyworks.operators.joins import (
    build_hot_key_condition,
    lookup_join,
    union_by_name,
)
from tallyworks.quality.suite import quality_report
from tallyworks.session import run_concurrently
from tallyworks.sources.schemas import (
    INVENTORY_FACT_DATES,
    INVENTORY_KEYS,
    INVENTORY_SCHEMAS,
    TEXT,
)
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore
from tallyworks.sources.tables import load_sources, session_for

KEPT = "kept"
CHECKS_TABLE = "data_quality_checks"

CONTROL_COLUMNS = {
    "product_master": "reorder_point",
    "inventory_snapshot": "physical_qty",
    "stock_transactions": "quantity",
    "demand_orders": "ordered_qty",
    "cycle_counts": "variance_qty",
}

_INVALID_VALUE_CONDITIONS = {
    "inventory_snapshot": "system_qty < 0 OR physical_qty < 0",
    "demand_orders": "shipped_qty > ordered_qty OR ship_date < order_date",
}


def quarantine_table_name(source: str) -> str:
    return f"{source}_set_aside"


def normalized(rows: DataFrame) -> DataFrame:
    """Trim spaces from the SKU, transaction type and flag columns, and uppercase their ASCII letters."""
    code_columns = [
        name
        for name in rows.columns
        if name in ("sku", "transaction_type") or name.endswith("_flag")
    ]
    return rows.withColumns({name: ascii_upper(trim(name)) for name in code_columns})


def _get_rejection_reason(source: str) -> Column:
    """Return an expression for the first row-level validation failure, which is null for valid rows."""
    is_fact = source in INVENTORY_FACT_DATES
    required_columns = [
        field.name
        for field in INVENTORY_SCHEMAS[source]
        if is_fact
        and field.name != "ship_date"
        and (field.dataType != TEXT or field.name == "location")
    ]
    is_incomplete = " OR ".join(
        ["coalesce(sku, '') = ''", *(f"{name} IS NULL" for name in required_columns)]
    )
    return expr(f"""
        CASE WHEN {is_incomplete} THEN 'incomplete'
             WHEN is_unknown THEN 'unknown_sku'
             WHEN {_INVALID_VALUE_CONDITIONS.get(source, "false")} THEN 'impossible'
        END""")


def _validate_rows(source: str, rows: DataFrame, products: DataFrame) -> DataFrame:
    """Normalize the rows and add their rejection reason as ``outcome``."""
    # Unknown SKUs are far fewer than known ones, so joining against them usually avoids shuffling the source rows.
    source_skus = normalized(rows.select("sku").distinct())
    unknown_skus = materialize(
        source_skus.join(distinct_skus(normalized(products)), "sku", "anti").distinct()
    )
    flagged_df = lookup_join(
        normalized(rows),
        unknown_skus.withColumn("is_unknown", lit(True)),
        "sku",
        "left",
    )
    return flagged_df.select(
        *rows.columns, _get_rejection_reason(source).alias("outcome")
    )


def _mark_duplicates_by_window(validated_df: DataFrame, key: list[str]) -> DataFrame:
    """Mark each valid row as ``kept``, ``duplicate`` or ``superseded`` based on its rank within its key."""
    sort_columns = [
        desc_nulls_last(name) for name in validated_df.drop(*key, "outcome").columns
    ]
    window = Window.partitionBy(*key).orderBy(asc_nulls_first("outcome"), *sort_columns)
    outcome_expr = (
        when(row_number().over(window) == 1, KEPT)
        .when(rank().over(window) == 1, "duplicate")
        .otherwise("superseded")
    )
    return validated_df.withColumn("outcome", coalesce("outcome", outcome_expr))


def _mark_duplicates_by_aggregation(
    validated_df: DataFrame, key: list[str]
) -> DataFrame:
    """Assign the same outcomes as ``_mark_duplicates_by_window`` using an aggregation.

    This is more expensive but handles skew, as it avoids sending all rows for a key to a single task.
    """
    columns = validated_df.drop("outcome").columns
    # Materialized row IDs break ties between exact duplicates, so max() picks one row per key without sorting its rows.
    indexed_df = materialize(
        validated_df.withColumn("number", monotonically_increasing_id())
    )
    valid_df = indexed_df.filter("outcome IS NULL").withColumns(
        {"key": struct(*key), "values": struct(*columns)}
    )
    max_per_key_df = materialize(
        valid_df.groupBy("key").agg(F.max(struct("values", "number")).alias("best"))
    )
    outcome_expr = f"IF(number = best.number, '{KEPT}', IF(values = best.values, 'duplicate', 'superseded')) AS outcome"
    marked_df = lookup_join(valid_df, max_per_key_df, "key").selectExpr(
        *columns, outcome_expr
    )
    return union_by_name(
        [indexed_df.filter("outcome IS NOT NULL").drop("number"), marked_df]
    )


def repair(
    source: str, rows: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a source into valid, deduplicated rows and quarantined rows with their ``outcome``.

    There is no version column, so the greatest valid row per key is kept, comparing columns in table order with null
    lowest. Its exact copies are marked ``duplicate`` and the other valid rows ``superseded``.

    The rows are shuffled once, with snapshots partitioned by bin. Co-locating a bin's history makes storage compact and
    lets downstream reports pre-aggregate it before their own shuffles. Hot keys are processed separately to avoid skew.
    """
    date_keys = [
        name
        for name in INVENTORY_KEYS[source]
        if name == INVENTORY_FACT_DATES.get(source)
    ]
    partition_keys = [name for name in INVENTORY_KEYS[source] if name not in date_keys]
    key = partition_keys + date_keys
    df = _validate_rows(source, rows, products)
    hot_dfs = []
    if is_hot_key := build_hot_key_condition(normalized(rows), partition_keys):
        hot_dfs.append(_mark_duplicates_by_aggregation(df.filter(is_hot_key), key))
        df = df.filter(f"NOT ({is_hot_key})")
    marked_df = materialize(
        union_by_name(
            [_mark_duplicates_by_window(df.repartition(*partition_keys), key), *hot_dfs]
        )
    )
    return marked_df.filter(col("outcome") == KEPT).drop("outcome"), marked_df.filter(
        col("outcome") != KEPT
    )


def repair_sources(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Write the five cleaned sources, their quarantine tables, and the quality check results for the cleaned data.

    All eleven tables are replaced atomically. Return the stored row counts and control totals by source and outcome.
    """
    spark = session_for(spark, source_dir, INVENTORY_SCHEMAS)
    sources = load_sources(spark, source_dir, INVENTORY_SCHEMAS, allow_empty=True)
    repair_jobs = [
        partial(repair, name, df, sources["product_master"])
        for name, df in sources.items()
    ]
    cleaned, quarantined = (
        dict(zip(sources, tables))
        for tables in zip(*run_concurrently(spark, repair_jobs))
    )
    store = TableStore(spark, output_dir)
    store.write(
        replace=cleaned
        | {quarantine_table_name(name): df for name, df in quarantined.items()}
        | {CHECKS_TABLE: quality_report(InventoryAnalysis(cleaned))}
    )
    outcomes_df = union_by_name(
        df.selectExpr(f"'{name}' AS source", "outcome", f"{control_col} AS control")
        for name, control_col in CONTROL_COLUMNS.items()
        for df in (
            store[name].withColumn("outcome", lit(KEPT)),
            store[quarantine_table_name(name)],
        )
    )
    return outcomes_df.groupBy("source", "outcome").agg(
        expr("count(*) AS records"), expr("coalesce(sum(control), 0) AS control_total")
    )

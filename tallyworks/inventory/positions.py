"""Aggregate snapshots into stock positions. A pair is a (SKU, location); variance is system minus physical quantity.

The snapshot table is by far the largest, so it is aggregated to pair grain before any join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tallyworks.functions.numbers import MONEY_TYPE, money_sum
from tallyworks.functions.packing import unpack_first_sql, pack, unpack_second_sql
from tallyworks.functions.text import flags_to_yes_no
from tallyworks.inventory.policy import MIN_RECURRING_EVENTS
from tallyworks.operators.joins import lookup_join

PAIR_KEYS = ["sku", "location"]

# Columns that must be non-null for a snapshot to be analysed. The zone is optional.
REQUIRED_SNAPSHOT_COLUMNS = (
    "snapshot_date",
    "sku",
    "location",
    "system_qty",
    "physical_qty",
    "unit_cost",
)

_IS_COMPLETE_SQL = " AND ".join(
    f"{column} IS NOT NULL" for column in REQUIRED_SNAPSHOT_COLUMNS
)
_VARIANCE_SQL = "CAST(system_qty AS BIGINT) - physical_qty"

POSITION_COLUMNS = (
    "sku product_name category supplier unit_cost reorder_point safety_stock lead_time_days location_count "
    "total_system_qty total_physical_qty total_quantity_variance total_absolute_quantity_variance "
    "inventory_value adjustment_exposure"
).split()

_HISTORY_COLUMNS = (
    "sku location zone snapshot_count adjustment_exposure variance_event_count recurring_variance "
    "latest_date latest_system_qty latest_physical_qty quantity_variance"
).split()


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Deduplicate the product master by SKU, taking the maximum of each column and filling numeric nulls with 0."""
    text_aggs = [
        f"max({column}) AS {column}"
        for column in ("product_name", "category", "supplier")
    ]
    numeric_aggs = [
        f"coalesce(max({column}), 0) AS {column}"
        for column in ("unit_cost", "reorder_point", "safety_stock", "lead_time_days")
    ]
    return products.groupBy("sku").agg(*map(expr, text_aggs + numeric_aggs))


def distinct_skus(products: DataFrame) -> DataFrame:
    """Return the distinct SKUs in the product master."""
    return products.select("sku").distinct()


def filter_complete_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with no nulls in the required columns and add a ``variance`` column."""
    return snapshots.filter(_IS_COMPLETE_SQL).withColumn(
        "variance", expr(_VARIANCE_SQL)
    )


def incomplete_snapshot_reason() -> Column:
    """Return a column listing the missing required values, such as ``missing sku, unit_cost``, or null if none."""
    null_checks = ", ".join(
        f"IF({column} IS NULL, '{column}', NULL)"
        for column in REQUIRED_SNAPSHOT_COLUMNS
    )
    return expr(f"'missing ' || nullif(concat_ws(', ', {null_checks}), '')")


def snapshot_period(snapshots: DataFrame) -> Column:
    """Return a scalar struct of ``first_day``, ``last_day`` and inclusive ``days`` for all snapshots, usable or not."""
    min_date = "min(snapshot_date)"
    max_date = "max(snapshot_date)"
    period = f"struct({min_date} AS first_day, {max_date} AS last_day, datediff({max_date}, {min_date}) + 1 AS days)"
    return snapshots.selectExpr(period).scalar()


def variance_totals(snapshots: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate complete snapshots by ``group_keys`` into additive measures for adjustment value and accuracy."""
    return (
        filter_complete_snapshots(snapshots)
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS snapshot_count"),
            expr("count_if(variance <> 0) AS variance_event_count"),
            expr("sum(abs(variance)) AS absolute_variance"),
            expr("sum(greatest(physical_qty, 1)) AS accuracy_base"),
            money_sum("abs(nullif(variance, 0)) * unit_cost").alias(
                "adjustment_exposure"
            ),
        )
    )


def pair_summary(snapshots: DataFrame) -> DataFrame:
    """Aggregate all snapshots to one row per SKU and location, with ``recorded_rows``, ``first_day`` and ``last_day``.

    The ``variance_totals`` measures and latest values use complete snapshots only. The latest snapshot has the highest
    date, with ties broken by physical quantity, system quantity and cost. A pair's zone, cost and variance rarely
    change, so snapshots are pre-aggregated by those columns using cheap fixed-width aggregates.
    """
    pre_aggregated = (
        snapshots.withColumn(
            "variance", expr(f"IF({_IS_COMPLETE_SQL}, {_VARIANCE_SQL}, NULL)")
        )
        .groupBy(*PAIR_KEYS, "zone", "variance", "unit_cost")
        .agg(
            expr("count(*) AS snapshots"),
            expr("sum(greatest(physical_qty, 1)) AS accuracy_base"),
            expr(f"max({pack('unix_date(snapshot_date)', 'physical_qty')}) AS newest"),
            expr("min(snapshot_date) AS first_day"),
            expr("max(snapshot_date) AS last_day"),
        )
    )
    pairs = pre_aggregated.groupBy(*PAIR_KEYS).agg(
        expr("sum(snapshots) AS recorded_rows"),
        expr("min(first_day) AS first_day"),
        expr("max(last_day) AS last_day"),
        expr("sum(IF(variance IS NULL, 0, snapshots)) AS snapshot_count"),
        expr("sum(IF(variance <> 0, snapshots, 0)) AS variance_event_count"),
        expr("sum(abs(variance) * snapshots) AS absolute_variance"),
        expr("sum(IF(variance IS NULL, 0, accuracy_base)) AS accuracy_base"),
        money_sum("abs(variance) * snapshots * unit_cost").alias("adjustment_exposure"),
        expr(
            "max(IF(variance IS NULL OR zone IS NULL, NULL, struct(last_day AS day, zone))) AS newest_zone"
        ),
        expr(
            "max(IF(variance IS NULL, NULL, struct(newest, variance, unit_cost))) AS latest"
        ),
    )
    return pairs.selectExpr(
        "* EXCEPT (latest)",
        f"variance_event_count >= {MIN_RECURRING_EVENTS} AS recurring_variance",
        f"date_from_unix_date({unpack_first_sql('latest.newest')}) AS latest_date",
        f"{unpack_second_sql('latest.newest')} + latest.variance AS latest_system_qty",
        f"{unpack_second_sql('latest.newest')} AS latest_physical_qty",
        "latest.variance AS quantity_variance",
        "latest.unit_cost AS latest_unit_cost",
    )


def pair_history(snapshots: DataFrame) -> DataFrame:
    """Compute ``pair_summary`` over complete snapshots only."""
    return pair_summary(snapshots.filter(_IS_COMPLETE_SQL))


def recorded_pairs(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``pair_summary`` and flag pairs with a complete snapshot and a product master match as ``usable``."""
    known_skus = distinct_skus(products).withColumn("known", lit(True))
    joined = lookup_join(
        pair_summary(snapshots), known_skus, "sku", "left", store_rows=True
    )
    return joined.withColumn(
        "usable", expr("known IS NOT NULL AND snapshot_count > 0")
    ).drop("known")


def location_totals(pairs: DataFrame) -> DataFrame:
    """Aggregate pairs by location, using the most recent zone recorded for any SKU at that location."""
    return pairs.groupBy("location").agg(
        expr("max(newest_zone).zone AS zone"),
        expr("count(*) AS sku_location_records"),
        expr("count_if(recurring_variance) AS recurring_variance_pairs"),
        expr("sum(absolute_variance) AS absolute_variance"),
        expr("sum(accuracy_base) AS accuracy_base"),
        money_sum("adjustment_exposure").alias("total_adjustment_value"),
    )


def with_location_facts(pairs: DataFrame) -> DataFrame:
    """Add the location-level ``zone`` and ``recurring_variance_pairs`` columns to each pair."""
    return lookup_join(
        pairs,
        location_totals(pairs).select("location", "zone", "recurring_variance_pairs"),
        "location",
    )


def variance_history_report(pairs: DataFrame) -> DataFrame:
    """Return the variance history and latest stock position for each pair."""
    return flags_to_yes_no(with_location_facts(pairs).selectExpr(*_HISTORY_COLUMNS))


def sku_positions(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate pairs to one row per product master SKU, summing each location's latest stock and all-time exposure.

    ``inventory_value`` uses the product master cost; ``snapshot_value`` uses each location's latest snapshot cost.
    """
    totals = pairs.groupBy("sku").agg(
        expr("count(*) AS location_count"),
        expr("sum(latest_system_qty) AS total_system_qty"),
        expr("sum(latest_physical_qty) AS total_physical_qty"),
        expr("sum(quantity_variance) AS total_quantity_variance"),
        expr("sum(abs(quantity_variance)) AS total_absolute_quantity_variance"),
        expr("sum(absolute_variance) AS absolute_variance"),
        expr("max(latest_unit_cost) AS snapshot_cost"),
        money_sum("latest_physical_qty * latest_unit_cost").alias("snapshot_value"),
        money_sum("adjustment_exposure").alias("adjustment_exposure"),
    )
    inventory_value = expr(f"CAST(total_physical_qty * unit_cost AS {MONEY_TYPE})")
    return totals.join(deduplicate_products(products), "sku").withColumn(
        "inventory_value", inventory_value
    )

"""Supporting analytics for the priority queues: turnover, slow-moving stock, variance and supplier service levels."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from tallyworks.functions.numbers import MONEY_TYPE, money_sum, percent, safe_divide
from tallyworks.functions.text import label
from tallyworks.inventory.kpis import IS_SHIPPED_SQL, IS_SHIPPED_ON_TIME_SQL
from tallyworks.inventory.positions import (
    PAIR_KEYS,
    deduplicate_products,
    filter_complete_snapshots,
    distinct_skus,
    snapshot_period,
    variance_totals,
)
from tallyworks.inventory.replenishment import MATERIALITY_MEASURES
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import with_running_sums
from tallyworks.operators.quantiles import SKETCH_ACCURACY
from tallyworks.operators.selection import ALL


def turnover(snapshots: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute turnover per SKU: cost of goods shipped in the snapshot period divided by average inventory value.

    Each bin is averaged separately so that bins with more frequent snapshots are not overweighted.
    """
    average_inventory = (
        filter_complete_snapshots(snapshots)
        .groupBy(*PAIR_KEYS)
        .agg(
            safe_divide("sum(physical_qty * unit_cost)", "count(*)").alias("bin_value")
        )
        .groupBy("sku")
        .agg(expr("sum(bin_value) AS average_inventory_value"))
    )
    shipped_by_sku = (
        orders.withColumn("period", snapshot_period(snapshots))
        .groupBy("sku")
        .agg(
            expr(
                "sum(IF(ship_date BETWEEN period.first_day AND period.last_day, shipped_qty, 0)) AS shipped_qty"
            )
        )
    )
    # Round to avoid dividing by a floating-point residual when bin values cancel out.
    has_positive_value = expr("round(average_inventory_value, 9) > 0")
    return (
        average_inventory.join(deduplicate_products(products), "sku")
        .join(shipped_by_sku, "sku", "left")
        .selectExpr(
            "sku",
            "category",
            "coalesce(shipped_qty, 0) * unit_cost AS cogs",
            "average_inventory_value",
        )
        .withColumn(
            "turnover",
            when(has_positive_value, safe_divide("cogs", "average_inventory_value")),
        )
    )


def slow_movers(
    supply: DataFrame,
    movements: DataFrame,
    slow_after_days: int = 90,
    overstocked_above_days: int = 365,
) -> DataFrame:
    """Return in-stock SKUs that are obsolete (never picked), slow (not picked recently) or overstocked.

    ``supply`` comes from ``replenishment.sku_supply``; the as-of date is the last day of its snapshot period.
    """
    as_of_date = supply.selectExpr("max(period.last_day)").scalar()
    last_picks = (
        movements.filter(
            (col("transaction_type") == "PICK")
            & (col("transaction_date") <= as_of_date)
        )
        .groupBy("sku")
        .agg(expr("max(transaction_date) AS last_pick_date"))
    )
    stock_class_sql = f"""
        CASE WHEN last_pick_date IS NULL THEN 'obsolete'
             WHEN datediff(period.last_day, last_pick_date) > {slow_after_days:d} THEN 'slow'
             WHEN days_of_supply > {overstocked_above_days:d} THEN 'overstocked'
        END AS stock_class"""
    return (
        supply.filter("total_physical_qty > 0")
        .join(last_picks, "sku", "left")
        .selectExpr(
            "sku",
            stock_class_sql,
            "total_physical_qty",
            "inventory_value",
            "days_of_supply",
            "last_pick_date",
        )
        .filter("stock_class IS NOT NULL")
    )


def variance_by_category_and_zone(
    snapshots: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate adjustment value and accuracy by category and zone, with subtotals for each and a grand total."""
    categories = deduplicate_products(products).select("sku", "category")
    variances = lookup_join(
        variance_totals(snapshots, "sku", "zone"),
        categories,
        "sku",
        keys_from=snapshots,
    ).withColumns({"category": label(col("category")), "zone": label(col("zone"))})
    return (
        variances.cube("category", "zone")
        .agg(
            expr(
                "array('category_zone', 'category', 'zone', 'total')[CAST(grouping_id() AS INT)] AS level"
            ),
            expr("sum(snapshot_count) AS snapshot_count"),
            expr("sum(variance_event_count) AS variance_events"),
            money_sum("adjustment_exposure").alias("adjustment_value"),
            percent(
                "sum(accuracy_base) - sum(absolute_variance)", "sum(accuracy_base)"
            ).alias("accuracy_pct"),
        )
        .fillna(ALL, ["category", "zone"])
        .selectExpr("level", "* EXCEPT (level)")
    )


def value_risk_segments(
    positions: DataFrame, thresholds: Mapping[str, Decimal]
) -> DataFrame:
    """Return SKU counts and totals for the four high/low inventory value and exposure segments, including empty ones."""
    is_high_value = f"inventory_value >= {thresholds['inventory_value']:f}"
    is_high_risk = f"adjustment_exposure > 0 AND adjustment_exposure >= {thresholds['adjustment_exposure']:f}"

    def build_segment_sql(value_band: str, risk_band: str) -> str:
        filter_clause = (
            f"FILTER (WHERE value_band = '{value_band}' AND risk_band = '{risk_band}')"
        )
        amount_fields = ", ".join(
            f"CAST(coalesce(sum({name}) {filter_clause}, 0) AS {MONEY_TYPE}) AS {name}"
            for name in ("inventory_value", "adjustment_exposure")
        )
        band_fields = f"'{value_band}' AS value_band, '{risk_band}' AS risk_band"
        return f"struct({band_fields}, count(*) {filter_clause} AS sku_count, {amount_fields})"

    segment_structs = ", ".join(
        build_segment_sql(value, risk)
        for value in ("high", "low")
        for risk in ("high", "low")
    )
    banded_positions = positions.selectExpr(
        "*",
        f"IF({is_high_value}, 'high', 'low') AS value_band",
        f"IF({is_high_risk}, 'high', 'low') AS risk_band",
    )
    return banded_positions.selectExpr(f"inline(array({segment_structs}))")


def exposure_pareto(
    snapshots: DataFrame, products: DataFrame, weekly_share: Decimal = Decimal("0.2")
) -> DataFrame:
    """Rank SKUs by exposure, compute their cumulative share and flag the top ``weekly_share`` for weekly counts."""
    exposures = variance_totals(snapshots, "sku").join(distinct_skus(products), "sku")
    running_totals = with_running_sums(
        exposures.select("sku", "adjustment_exposure"),
        [desc("adjustment_exposure"), "sku"],
        {"skus": lit(1), "exposure": col("adjustment_exposure")},
    )
    return running_totals.select(
        col("skus").alias("exposure_rank"),
        "sku",
        "adjustment_exposure",
        percent("exposure", "exposure_total").alias("cumulative_share_pct"),
        expr(
            f"adjustment_exposure > 0 AND skus <= ceil({weekly_share} * skus_total) AS weekly_count"
        ),
    )


def supplier_scorecard(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the fill rate, short-shipped line rate and on-time shipment rate of customer orders by supplier."""
    service_by_sku = (
        orders.filter("ordered_qty IS NOT NULL AND shipped_qty IS NOT NULL")
        .groupBy("sku")
        .agg(
            expr("count(*) AS lines"),
            expr("count_if(shipped_qty < ordered_qty) AS short_lines"),
            expr("sum(ordered_qty) AS ordered"),
            expr("sum(least(shipped_qty, ordered_qty)) AS filled"),
            expr(f"count_if({IS_SHIPPED_SQL}) AS shipments"),
            expr(f"count_if({IS_SHIPPED_ON_TIME_SQL}) AS on_time"),
        )
    )
    return (
        service_by_sku.join(deduplicate_products(products), "sku", "left")
        .groupBy(label(col("supplier")).alias("supplier"))
        .agg(
            expr("sum(lines) AS order_lines"),
            percent("sum(short_lines)", "sum(lines)").alias("short_line_rate_pct"),
            percent("sum(filled)", "sum(ordered)").alias("fill_rate_pct"),
            percent("sum(on_time)", "sum(shipments)").alias("on_time_rate_pct"),
        )
    )


def estimate_materiality_thresholds(
    positions: DataFrame, probability: float
) -> DataFrame:
    """Estimate materiality thresholds from a fixed-size sketch, with the exact count of SKUs at or above each."""
    estimates = positions.selectExpr(
        *(
            f"percentile_approx(double({name}), {probability}, {SKETCH_ACCURACY})"
            for name in MATERIALITY_MEASURES
        )
    ).first()
    measure_structs = ", ".join(
        f"struct('{name}' AS measure, count(*) AS sku_count, {threshold or 0.0!r}D AS threshold,"
        f" count_if(CAST({name} AS DOUBLE) >= {threshold or 0.0!r}D) AS skus_at_or_above)"
        for name, threshold in zip(MATERIALITY_MEASURES, estimates)
    )
    return positions.selectExpr(f"inline(array({measure_structs}))")


def estimate_stock_quartiles(snapshots: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate bin stock value quartiles (rank error at most ``1 / accuracy``) per zone and month, with exact min/max."""
    return (
        snapshots.filter(
            "zone IS NOT NULL AND physical_qty IS NOT NULL AND unit_cost IS NOT NULL"
        )
        .selectExpr(
            "zone",
            "trunc(snapshot_date, 'month') AS month",
            "double(physical_qty * unit_cost) AS value",
        )
        .groupBy("zone", "month")
        .agg(
            expr("count(*) AS snapshot_count"),
            expr("min(value) AS min_value"),
            expr(
                f"percentile_approx(value, array(0.25, 0.5, 0.75), {accuracy:d}) AS quartiles"
            ),
            expr("max(value) AS max_value"),
        )
        .selectExpr(
            "* EXCEPT (quartiles, max_value)",
            "quartiles[0] AS q1",
            "quartiles[1] AS median",
            "quartiles[2] AS q3",
            "max_value",
        )
    )

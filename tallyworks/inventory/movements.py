"""Stock movement analysis: transaction type counts, adjustments by shift and zone, and transfer location groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyworks.functions.numbers import money_sum, percent
from tallyworks.functions.text import label
from tallyworks.inventory.positions import deduplicate_products
from tallyworks.operators.components import find_connected_components
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.scratch import materialize


def movement_mix(movements: DataFrame) -> DataFrame:
    """Count rows per transaction type. Types are not normalized, so misspellings remain visible."""
    return movements.groupBy("transaction_type").agg(expr("count(*) AS records"))


def adjustments_by_shift(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Compute adjustment count, rate, quantity and value at product master cost for each shift and zone."""
    is_adjustment = "transaction_type = 'ADJUSTMENT'"
    # Only adjustments need a cost, so pre-aggregate all other movements to one row per shift and zone before the join.
    totals = movements.groupBy(
        label(col("shift")).alias("shift"),
        label(col("zone")).alias("zone"),
        expr(f"IF({is_adjustment}, sku, NULL) AS sku"),
    ).agg(
        expr("count(*) AS movements"),
        expr(f"count_if({is_adjustment}) AS adjustments"),
        expr(
            f"sum(IF({is_adjustment}, abs(CAST(quantity AS BIGINT)), 0)) AS adjusted_qty"
        ),
    )
    return (
        lookup_join(
            totals,
            deduplicate_products(products).select("sku", "unit_cost"),
            "sku",
            "left",
            keys_from=movements,
        )
        .groupBy("shift", "zone")
        .agg(
            expr("sum(movements) AS movements"),
            expr("sum(adjustments) AS adjustments"),
            percent("sum(adjustments)", "sum(movements)").alias("adjustment_rate_pct"),
            expr("coalesce(sum(adjusted_qty), 0) AS adjusted_qty"),
            money_sum("adjusted_qty * unit_cost").alias("adjusted_value"),
        )
    )


def transfer_groups(movements: DataFrame) -> DataFrame:
    """Group locations into the connected components of the stock transfer graph.

    The outbound and inbound legs of a transfer share a SKU and a ``reference_id``. If a transfer has both directions,
    all its locations are connected, so an edge from each to the minimum location is equivalent to all pairwise edges.
    """
    transfer_keys = ["sku", "reference_id"]
    legs = materialize(
        movements.filter(
            "transaction_type IN ('TRANSFER_OUT', 'TRANSFER_IN') AND location IS NOT NULL"
        )
        .selectExpr(
            *transfer_keys, "location", "transaction_type = 'TRANSFER_OUT' AS outbound"
        )
        .distinct()
    )
    keyed_legs = legs.filter("sku IS NOT NULL AND trim(reference_id) <> ''")
    hubs = (
        keyed_legs.groupBy(*transfer_keys)
        .agg(
            expr("min(location) AS hub"),
            expr("min(outbound) <> max(outbound) AS is_matched"),
        )
        .filter("is_matched")
    )
    edges = lookup_join(keyed_legs, hubs, transfer_keys).select("location", "hub")
    return find_connected_components(legs.select("location").distinct(), edges)

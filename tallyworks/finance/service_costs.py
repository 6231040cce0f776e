"""Cost to serve: allocate freight and labor to sales lines by month and region.

Expenses and sales are first aggregated into cost pools, so individual expenses are never joined to sales lines.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from tallyworks.finance.sales import month_start, with_economics
from tallyworks.functions.numbers import money_sum
from tallyworks.functions.text import MISSING_LABEL, label
from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.sources.scratch import materialize

FREIGHT_CATEGORIES = ("Haulage",)
LABOR_CATEGORIES = ("Wages",)

_COST_POOL_KEYS = ["month", "region"]
_DIMENSIONS = {
    "customer": "customer_id",
    "product": "product",
    "region": "region",
    "channel": "channel",
}


def _build_cost_pools(
    lines: DataFrame,
    expenses: DataFrame,
    freight: Collection[str],
    labor: Collection[str],
) -> DataFrame:
    """Aggregate costs, units and line counts by month and region. Pools with a null key get no units or lines."""
    cost_columns = [
        when(col("expense_category").isin(*categories), col("amount")).alias(name)
        for name, categories in {"freight": freight, "labor": labor}.items()
    ]
    costs = expenses.select(
        month_start("expense_date").alias("month"), "region", *cost_columns
    )
    cost_drivers = lines.dropna(subset=_COST_POOL_KEYS).selectExpr(
        *_COST_POOL_KEYS, "units", "1 AS line"
    )
    return (
        union_by_name([costs, cost_drivers])
        .groupBy(*_COST_POOL_KEYS)
        .agg(
            *(money_sum(name).alias(name) for name in ("freight", "labor")),
            expr("nvl(sum(units), 0) AS pool_units"),
            expr("count(line) AS pool_lines"),
        )
    )


def cost_to_serve(
    sales: DataFrame,
    expenses: DataFrame,
    order_customers: DataFrame,
    freight: Collection[str] = FREIGHT_CATEGORIES,
    labor: Collection[str] = LABOR_CATEGORIES,
) -> DataFrame:
    """Compute gross profit net of allocated freight and labor for each customer, product, region and channel.

    Freight is allocated by absolute units and labor by line count. An order with multiple customers uses the maximum
    customer ID. Costs that can't be allocated go to one ``unallocated`` row, which reconciles each dimension's total.
    """
    if overlap := set(freight) & set(labor):
        raise ValueError(f"These categories would be charged twice: {sorted(overlap)}")
    lines = with_economics(sales).withColumns(
        {"month": month_start("order_date"), "units": expr("abs(BIGINT(units))")}
    )
    pools = materialize(_build_cost_pools(lines, expenses, freight, labor))
    customer_lookup = order_customers.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id")
    )

    dimension_structs = [
        struct(lit(name), label(col(source))) for name, source in _DIMENSIONS.items()
    ]
    totals = (
        lookup_join(lines, customer_lookup, "order_id", "left")
        .select("*", inline(array(*dimension_structs)).alias("dimension", "member"))
        .groupBy("dimension", "member", *_COST_POOL_KEYS)
        .agg(
            count("*").alias("lines"),
            *(F.sum(name).alias(name) for name in ("units", "revenue", "gross_profit")),
        )
    )
    allocated = (
        lookup_join(totals, pools, _COST_POOL_KEYS, "left", store_rows=True)
        .groupBy("dimension", "member")
        .agg(
            F.sum("lines").alias("order_lines"),
            *(money_sum(name).alias(name) for name in ("revenue", "gross_profit")),
            expr(
                "sum(try_divide(DOUBLE(freight) * units, pool_units)) AS freight_cost"
            ),
            expr("sum(try_divide(DOUBLE(labor) * lines, pool_lines)) AS labor_cost"),
        )
    )
    unallocated = pools.selectExpr(
        "'unallocated' AS dimension",
        f"'{MISSING_LABEL}' AS member",
        "DOUBLE(sum(IF(pool_units = 0, freight, 0))) AS freight_cost",
        "DOUBLE(sum(IF(pool_lines = 0, labor, 0))) AS labor_cost",
    )
    return (
        union_by_name([allocated, unallocated])
        .fillna(0)
        .selectExpr(
            "*",
            "gross_profit - freight_cost - labor_cost AS contribution",
            "IF(revenue > 0, 100 * (freight_cost + labor_cost) / revenue, NULL) AS service_cost_pct",
        )
    )

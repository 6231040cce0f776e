"""Column-level profiling for tables with any schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    theta_sketch_estimate,
)
from pyspark.sql.types import NumericType

from tallyworks.explore.charts import MAX_BAR_SERIES, MAX_SERIES
from tallyworks.functions.names import column
from tallyworks.functions.sketches import theta_sketch
from tallyworks.functions.text import comparable_text
from tallyworks.sources.literals import literal_rows


def profile(df: DataFrame) -> DataFrame:
    """Return each column's role, exact missing and distinct counts, and whether it is usable as a chart series."""
    column_metadata = literal_rows(
        df.sparkSession,
        [
            (
                field.name,
                position,
                "numeric" if isinstance(field.dataType, NumericType) else "categorical",
            )
            for position, field in enumerate(df.schema, start=1)
        ],
        "column_name string, column_position int, role string",
    )
    counts = (
        df.select(
            posexplode(array(*map(comparable_text, df.schema))).alias("index", "value")
        )
        .groupBy("index", "value")
        .agg(expr("count(*) AS copies"))
        .groupBy(expr("index + 1 AS column_position"))
        .agg(
            expr("sum(IF(value IS NULL, copies, 0)) AS missing_count"),
            expr("count(value) AS distinct_count"),
        )
    )
    return (
        column_metadata.join(counts, "column_position", "left")
        .fillna(0)
        .selectExpr(
            *column_metadata.columns,
            "missing_count",
            "distinct_count",
            f"distinct_count <= {MAX_SERIES} AS usable_as_series",
            f"distinct_count <= {MAX_BAR_SERIES} AS usable_in_bars",
        )
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Compute exact null and approximate distinct counts per column in a single pass that shuffles only sketches."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(column(name).isNull()).alias("null_count"),
            theta_sketch_estimate(theta_sketch(column(name))).alias(
                "distinct_estimate"
            ),
        )
        for name in df.columns
    ]
    return df.select(inline(array(*summaries)))

"""Build option lists for dashboard slicers as rows of ``slicer``, ``parent`` and ``option_value``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyworks.functions.names import column
from tallyworks.operators.joins import union_by_name
from tallyworks.operators.ordering import with_running_sums


def value_options(df: DataFrame, name: str, under: str | None = None) -> DataFrame:
    """Return a column's distinct non-null values, grouped by the parent column ``under`` if given."""
    parent_expr = lit("") if under is None else column(under).cast("string")
    options_df = df.select(
        lit(name).alias("slicer"),
        parent_expr.alias("parent"),
        column(name).cast("string").alias("option_value"),
    )
    return options_df.filter(
        "parent IS NOT NULL AND option_value IS NOT NULL"
    ).distinct()


def range_options(df: DataFrame, name: str, slicer: str) -> DataFrame:
    """Return the bounds of a range slicer as the single-option lists ``<slicer>_min`` and ``<slicer>_max``."""
    bounds_df = df.agg(
        F.min(column(name)).alias(f"{slicer}_min"),
        F.max(column(name)).alias(f"{slicer}_max"),
    )
    return (
        bounds_df.unpivot([], None, "slicer", "bound")
        .filter("bound IS NOT NULL")
        .selectExpr("slicer", "'' AS parent", "CAST(bound AS STRING) AS option_value")
    )


def combine_options(*dfs: DataFrame) -> DataFrame:
    """Union option lists and add ``option_position`` and ``option_count`` within each slicer and parent."""
    ranked_df = with_running_sums(
        union_by_name(dfs),
        ["option_value"],
        {"place": lit(1)},
        within=["slicer", "parent"],
    )
    return ranked_df.withColumnsRenamed(
        {"place": "option_position", "place_total": "option_count"}
    )

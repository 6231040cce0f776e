"""Ranks and running sums over tables, or groups, that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tallyworks.functions.names import column
from tallyworks.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def with_rank(df: DataFrame, order: SortOrder, rank_col: str) -> DataFrame:
    """Prepend ``rank_col``, a global 1-based row number in the given order.

    Spark sorts range partitions in parallel and numbers the rows within each. Materializing them pins the sampled
    partition bounds, which would differ between runs. Partition sizes then give the offsets to the global ranks.
    """
    numbered = materialize(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _number",
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min("_number"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_rank = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_rank - first_row_id
        next_rank += row_count
    rank = expr(
        f"_number + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return numbered.select(rank.alias(rank_col), "*").drop("_range", "_number")


def with_running_sums(
    df: DataFrame,
    order: SortOrder,
    sums: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum ``<name>`` and a group total ``<name>_total`` for each entry of ``sums``.

    Sums restart for each group of ``within``. Groups are range-partitioned and summed in parallel, so a group does
    not have to fit in one task.
    """
    group_cols = [column(name) for name in within]
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    join_key = struct(*group_cols, "_range").alias("_part")

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*(zeroifnull(F.sum(value)).alias(name) for name, value in sums.items()))
        .select(
            join_key,
            count("*").over(group_window).alias("_parts"),
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_earlier")
                for name in sums
            ),
            *(
                (F.sum(name).over(group_window) - F.col(name)).alias(
                    f"_{name}_elsewhere"
                )
                for name in sums
            ),
        )
        .filter("_parts > 1")
    )

    partition_window = Window.partitionBy(*group_cols, "_range")
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sum_cols = [
        (
            zeroifnull(F.sum(value).over(window)) + zeroifnull(f"_{name}_{offset_kind}")
        ).alias(f"{name}{suffix}")
        for name, value in sums.items()
        for suffix, window, offset_kind in (
            ("", running_window, "earlier"),
            ("_total", partition_window, "elsewhere"),
        )
    ]
    joined = partitioned.select("*", join_key).join(broadcast(offsets), "_part", "left")
    return joined.select(*map(column, df.columns), *sum_cols)


def get_top_rows(df: DataFrame, order: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows with their rank as the first column. Each task emits only its local top ``n``."""
    rank = row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(n).select(rank.alias(rank_col), "*")


def get_top_rows_per_group(
    df: DataFrame, within: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank. Spark applies the limit before the shuffle."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*within).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def custom_sort_key(value: Column, ordered_values: Sequence[str]) -> Column:
    """Return a 1-based sort key for a custom order, such as severity. Unlisted values sort last."""
    position = array_position(lit(list(ordered_values)), value)
    return when(position > 0, position).otherwise(len(ordered_values) + 1).cast("int")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows, numbered in ``row_no``. Sorts by all columns, left to right, for determinism."""
    sort_cols = [
        to_json(column(name)) if "map<" in dtype else column(name)
        for name, dtype in df.dtypes
    ]
    top_rows = get_top_rows(
        df, [col.asc_nulls_last() for col in sort_cols], n, "_row_no"
    )
    return top_rows.select(
        F.col("_row_no").cast("int").alias("row_no"), *map(column, df.columns)
    )

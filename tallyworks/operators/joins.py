"""Skew-tolerant joins and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    log2,
)
from pyspark.sql.types import DateType, IntegralType, StringType

from tallyworks.functions.names import column, quoted
from tallyworks.sources.scratch import materialize

# Below these sizes, salting a key costs more than it saves.
MIN_ROWS_PER_TASK = 100
MIN_JOINED_ROWS_PER_TASK = 1000

JOINED_ROWS_PER_TASK = 5_000_000
MAX_IN_FILTER_KEYS = 2000


def estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _build_key_hash_exprs(*key_dfs: DataFrame) -> list[str]:
    """Build a SQL hash of each side's join keys, cast to common types so that equal keys hash equally."""
    common_dtypes = reduce(DataFrame.union, key_dfs).dtypes
    casts = (
        [
            f"CAST({quoted(key)} AS {dtype})"
            for key, (_, dtype) in zip(df.columns, common_dtypes)
        ]
        for df in key_dfs
    )
    return [f"xxhash64({', '.join(exprs)})" for exprs in casts]


def _salt(df: DataFrame) -> str:
    """Build a SQL salt that spreads even duplicate rows but, unlike a random salt, is stable across task retries."""
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return f"hash(spark_partition_id(), {', '.join(hashable_cols)})"


def _find_hot_keys(hashes: DataFrame) -> list[tuple[int, list[int]]]:
    """Return the hashes of keys larger than half an average partition, grouped by log2 of the salt buckets needed.

    There are at most two hot keys per shuffle partition. Sampling 100 rows per half partition finds them without
    shuffling the full table. The sample affects only partitioning, never the join result.
    """
    row_count = hashes.count()
    threshold = max(row_count / (2 * get_shuffle_partitions(hashes)), MIN_ROWS_PER_TASK)
    if row_count <= threshold:
        return []
    sample = hashes.sample(MIN_ROWS_PER_TASK / threshold, seed=0).repartition(1)
    key_sizes = sample.groupBy("_hash").agg(
        (count("*") / MIN_ROWS_PER_TASK).alias("shares")
    )
    return (
        key_sizes.filter("shares > 1")
        .groupBy(ceil(log2("shares")))
        .agg(collect_list("_hash"))
        .collect()
    )


def build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a never-null SQL predicate matching rows with a hot key, or None if there are no hot keys."""
    (key_hash,) = _build_key_hash_exprs(df.select(*map(column, keys)))
    literals = [
        f"{h}L"
        for _, hashes in _find_hot_keys(df.selectExpr(f"{key_hash} AS _hash"))
        for h in hashes
    ]
    return f"{key_hash} IN ({', '.join(literals)})" if literals else None


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    keys_from: DataFrame | None = None,
    store_rows: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key, handling key skew in ``df``.

    The lookup table is broadcast if it fits the threshold. Otherwise a first pass over ``df`` detects hot keys. Their
    rows are spread over as many salt buckets as needed, and only their lookup rows are replicated. Adaptive query
    execution (AQE) alone won't handle the skew when the lookup table comes directly from an aggregation.

    If ``df`` is expensive to compute, pass a small materialized source of its keys as ``keys_from``, or set
    ``store_rows`` to materialize it before that first pass.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)

    df = materialize(df) if store_rows else df
    key_hash, _ = _build_key_hash_exprs(
        df.select(*map(column, keys)), lookup_df.select(*map(column, keys))
    )
    hot_keys = _find_hot_keys(
        (df if keys_from is None else keys_from).selectExpr(f"{key_hash} AS _hash")
    )
    if not hot_keys:
        return df.join(lookup_df, keys, how)

    cases = (
        f"WHEN {key_hash} IN ({'L, '.join(map(str, hashes))}L) THEN {2**power}"
        for power, hashes in hot_keys
    )
    num_salts = f"CASE {' '.join(cases)} ELSE 1 END"
    salted = df.withColumn("_salt", expr(f"pmod({_salt(df)}, {num_salts})"))
    replicated = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def semi_join_keys(
    df: DataFrame, keys_df: DataFrame, max_filter_keys: int = MAX_IN_FILTER_KEYS
) -> DataFrame:
    """Semi-join ``df`` to a single-column DataFrame of distinct keys.

    Up to ``max_filter_keys`` string, integer or date keys become an IN filter instead, enabling Parquet data skipping.
    """
    (key,) = keys_df.schema
    if isinstance(key.dataType, (StringType, IntegralType, DateType)):
        if len(key_rows := keys_df.take(max_filter_keys + 1)) <= max_filter_keys:
            return df.filter(
                column(key.name).isin(
                    [value for (value,) in key_rows if value is not None]
                )
            )
    return lookup_join(df, keys_df, key.name, "semi")


def _plan_salt_grids(
    left_keys: DataFrame, right_keys: DataFrame, rows_per_task: int
) -> DataFrame:
    """Return the hash and salt grid dimensions of each key whose join output is too large for one task."""
    sides = [
        left_keys.selectExpr("_hash", "1 AS on_left"),
        right_keys.selectExpr("_hash", "1 AS on_right"),
    ]
    counts = (
        union_by_name(sides)
        .groupBy("_hash")
        .agg(expr("count(on_left) AS lefts"), expr("count(on_right) AS rights"))
        .withColumn("matches", expr("CAST(lefts AS DOUBLE) * rights"))
    )
    half_partition_rows = f"greatest(sum(matches) / {2 * get_shuffle_partitions(counts)}, {MIN_JOINED_ROWS_PER_TASK})"
    rows_per_cell = counts.selectExpr(
        f"least({half_partition_rows}, {rows_per_task})"
    ).scalar()
    return (
        counts.withColumn("cells", ceil(col("matches") / rows_per_cell))
        .filter("cells > 1")
        .withColumn("_height", expr("least(ceil(sqrt(cells / rights * lefts)), cells)"))
        .selectExpr("_hash", "_height", "ceil(cells / _height) AS _width")
        # A separate stage gives AQE the actual size, so it can broadcast a few grids or split a join with many.
        .hint("rebalance")
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    rows_per_task: int = JOINED_ROWS_PER_TASK,
) -> DataFrame:
    """Inner-join two DataFrames with disjoint column names, handling key skew on either or both sides.

    Key counts identify the keys whose join output would exceed one task's share or ``rows_per_task``.
    Each such key is salted over a 2D grid: every left row is replicated across one grid row and every
    right row across one grid column, so each pair matches exactly once. Other keys use a single cell.
    The join is lazy: no job runs until an action is called on the result.
    """
    left_hash, right_hash = _build_key_hash_exprs(
        left.select(column(left_key)), right.select(column(right_key))
    )
    hashed_left = left.filter(column(left_key).isNotNull()).withColumn(
        "_hash", expr(left_hash)
    )
    hashed_right = right.filter(column(right_key).isNotNull()).withColumn(
        "_hash", expr(right_hash)
    )
    grids = _plan_salt_grids(hashed_left, hashed_right, rows_per_task)

    def replicate_to_cells(
        df: DataFrame, key: str, cell_col: str, cells_expr: str
    ) -> DataFrame:
        with_grid = df.withColumn("_salt", expr(_salt(df))).join(grids, "_hash", "left")
        replicated = with_grid.fillna(1, ["_height", "_width"]).withColumn(
            cell_col, explode(expr(cells_expr))
        )
        # Fix the partition count, since AQE would otherwise coalesce partitions based on their small input size.
        return replicated.repartition(get_shuffle_partitions(df), column(key), cell_col)

    grid_row_expr = "transform(sequence(0, _width - 1), place -> pmod(_salt, _height) * _width + place)"
    grid_column_expr = "transform(sequence(0, _height - 1), place -> place * _width + pmod(_salt, _width))"
    join_condition = (column(left_key) == column(right_key)) & expr(
        "_left_cell = _right_cell"
    )
    joined = replicate_to_cells(
        hashed_left, left_key, "_left_cell", grid_row_expr
    ).join(
        replicate_to_cells(hashed_right, right_key, "_right_cell", grid_column_expr),
        join_condition,
    )
    return joined.select(*map(column, left.columns + right.columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row summaries with different columns into one row, without a join."""
    unioned = union_by_name(summaries)
    return unioned.selectExpr(
        *(f"max({quoted(name)}) AS {quoted(name)}" for name in unioned.columns)
    )

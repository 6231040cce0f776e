"""Tests for top-k nearest neighbour search against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from tallyworks.llm import duckdb_sql, queries, top_k
from tests.support import (
    JOB_FAILURE,
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    make_df,
    plan_of,
    tuples,
    write_parquet,
)


def brute_force_top_k(vectors, query_ids, k, score_fn):
    for query_id in query_ids:
        ranked = sorted(
            (-score_fn(vectors[query_id], vector), vec_id)
            for vec_id, vector in enumerate(vectors)
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize(
    "kind, spread", [("bigint", 3), ("bigint", 10**8), ("double", 1)]
)
def test_tiled_search_matches_brute_force_and_breaks_ties_by_lowest_id(
    wide_spark, metric, kind, spread
):
    vectors = (
        np.random.default_rng(1).normal(size=(600, 19)) * spread * 0.8 ** np.arange(19)
    )
    vectors = vectors if kind == "double" else vectors.astype(np.int64)
    vectors[::3] = vectors[0]
    df = make_df(
        wide_spark,
        f"vec_id bigint, embedding array<{kind}>",
        enumerate(vectors.tolist()),
    )
    result_df = top_k.find_nearest_neighbours(
        df.filter("vec_id % 10 = 0"),
        df,
        7,
        metric,
        block_values=4000 if spread > 3 else 900,
    )
    score_fns = {
        "inner_product": lambda a, b: (a @ b).item(),
        "euclidean": lambda a, b: -((a - b) @ (a - b)).item(),
    }
    assert_same_rows(
        result_df, brute_force_top_k(vectors, range(0, 600, 10), 7, score_fns[metric])
    )
    assert "Cartesian" not in plan_of(result_df) and "NestedLoop" not in plan_of(
        result_df
    )


def test_bounds_prune_most_pairs_early_without_false_negatives():
    values = (
        np.random.default_rng(2).normal(size=(64, 1000)) * 0.9 ** np.arange(64)[:, None]
    )
    columns = top_k._Columns.of(np.arange(1000), values, np.zeros(1000))
    scores = values[:, :20].T @ values
    thresholds = np.sort(scores)[:, -10]
    query_idx, candidate_idx, actual_scores = top_k.find_pairs_above_threshold(
        columns.part(slice(20)), columns, thresholds, 10, Counter()
    )
    assert set(zip(*np.nonzero(scores >= thresholds[:, None]))) == set(
        zip(query_idx, candidate_idx)
    )
    assert actual_scores == pytest.approx(scores[query_idx, candidate_idx])

    first_quarter = columns._replace(blocks=columns.blocks[: len(columns.blocks) // 4])
    unpruned, *_ = top_k.find_pairs_above_threshold(
        first_quarter.part(slice(20)), first_quarter, thresholds, 10, Counter()
    )
    assert len(unpruned) < 0.05 * scores.size


@pytest.mark.parametrize("block_values", [top_k.BLOCK_VALUES, 70_000])
def test_uses_fewer_multiplications_than_brute_force_on_sample_data(
    spark, block_values
):
    embeddings_df = spark.read.parquet(f"{data_folder('sf0.1')}/embeddings.parquet")
    quantize_expr = "transform(embedding, x -> floor(64 * DOUBLE(x))) AS embedding"
    vectors_df = top_k.filter_finite_vectors(embeddings_df).selectExpr(
        "vec_id", quantize_expr
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    multiplications = spark.sparkContext.accumulator(0)
    result_df = top_k.find_nearest_neighbours(
        queries_df,
        vectors_df,
        20,
        skip_own=True,
        block_values=block_values,
        multiplications=multiplications,
    )
    assert_matches_sql(result_df, duckdb_sql.NEAREST_VECTORS, data_folder("sf0.1"))
    assert (
        0
        < multiplications.value
        < 0.92
        * queries_df.count()
        * vectors_df.count()
        * len(vectors_df.first().embedding)
    )


def test_high_dimensional_scores_are_exact_and_potential_overflow_raises(spark):
    vectors = np.random.default_rng(3).integers(-(10**6), 10**6, (6, 100_000))
    df = make_df(
        spark, "vec_id bigint, embedding array<bigint>", enumerate(vectors.tolist())
    )
    expected = brute_force_top_k(vectors, range(6), 3, lambda a, b: (a @ b).item())
    assert_same_rows(
        top_k.find_nearest_neighbours(df, df, 3, block_values=150_000), expected
    )
    overflow_df = make_df(
        spark,
        "vec_id bigint, embedding array<bigint>",
        [(1, [2**31, 2**31]), (2, [1, 1])],
    )
    with pytest.raises(JOB_FAILURE, match="may not fit a bigint"):
        top_k.find_nearest_neighbours(overflow_df, overflow_df, 1).collect()


def test_nearest_vectors_match_sql_on_sample_data(spark, medium_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, medium_dir),
        duckdb_sql.NEAREST_VECTORS,
        medium_dir,
    )


@pytest.mark.parametrize("size", [0, 1, 9])
def test_nearest_vectors_match_sql_on_edge_cases(spark, tmp_path, size):
    vectors = [
        [1, -0.001],
        [0, 0],
        [],
        [0.5],
        [1, 2, 3],
        None,
        [1, None],
        [float("nan"), 1],
        [1, float("-inf")],
    ]
    rows = [(20 * i - 40, vector, "clash") for i, vector in enumerate(vectors[:size])]
    write_parquet(
        tmp_path / "embeddings.parquet",
        "vec_id bigint, embedding array<float>, score string",
        rows,
    )
    assert_matches_sql(
        queries.nearest_vectors(spark, str(tmp_path)),
        duckdb_sql.NEAREST_VECTORS,
        tmp_path,
    )


def test_deduplicates_ids_and_drops_null_ids(spark):
    df = make_df(
        spark,
        "vec_id bigint, embedding array<int>",
        [(1, [2]), (1, [2]), (2, [3]), (2, [9]), (None, [99])],
    )
    assert sorted(tuples(top_k.find_nearest_neighbours(df, df, 5, skip_own=True))) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
    ]
    assert (
        top_k.find_nearest_neighbours(df, df.limit(0), 5).isEmpty()
        and top_k.find_nearest_neighbours(df.limit(0), df, 5).isEmpty()
    )

"""Tests comparing distributed operators with plain Python references on skewed, multi-partition data."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    spark_partition_id,
)

from tallyworks.operators import cleaning, ordering, quantiles
from tallyworks.operators.components import find_connected_components
from tallyworks.operators.day_sets import collect_day_sets
from tallyworks.operators.joins import (
    semi_join_keys,
    join_many_to_many,
    lookup_join,
    combine_summaries,
)
from tallyworks.operators.sampling import repeatable_sample
from tallyworks.operators.selection import filter_by_choices, apply_slicers
from tallyworks.session import derived_session
from tests.support import assert_same_rows, by_key, day, make_df, plan_of, tuples


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(wide_spark, how):
    keys = ["hot"] * 300 + [None] * 200 + [f"k{i}" for i in range(100)]
    df = make_df(
        wide_spark, "key string, n int", [(key, i % 3) for i, key in enumerate(keys)]
    )
    dim_df = make_df(
        wide_spark,
        "key string, v int",
        [("hot", 1), (None, 2), *((f"k{n}", n) for n in range(50, 150))],
    )
    assert_same_rows(lookup_join(df, dim_df, "key", how), df.join(dim_df, "key", how))


def test_salted_lookup_matches_keys_of_different_types(wide_spark):
    df = wide_spark.range(100).selectExpr("1 AS key", "id")
    assert lookup_join(df, wide_spark.range(5).toDF("key"), "key").count() == 100


def test_lookup_spreads_duplicate_hot_key_rows_across_partitions(wide_spark):
    df = wide_spark.range(0, 64_000, 1, 64).selectExpr("IF(id % 10 > 0, -1, id) AS key")
    joined_df = lookup_join(df, wide_spark.range(-1, 64_000).toDF("key"), "key")
    partition_sizes = [
        size for _, size in tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert "Broadcast" not in plan_of(joined_df)
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 0.45 * sum(
        partition_sizes
    )


def test_lookup_broadcasts_only_small_tables(spark):
    assert "BroadcastHashJoin" in plan_of(
        lookup_join(spark.range(10**9), spark.range(10), "id")
    )
    assert "Broadcast" not in plan_of(
        lookup_join(
            spark.range(10**9), spark.range(10**9), "id", keys_from=spark.range(9)
        )
    )


def test_many_to_many_join_distributes_keys_skewed_on_both_sides(spark):
    left = make_df(
        spark,
        "a int, i int",
        [(key, n % 50) for n, key in enumerate([1] * 90 + [2] * 300 + [3, 4, None])],
    )
    right = make_df(
        spark, "j int, b bigint", enumerate([1] * 70 + [2] + [3] * 200 + [4, 5, None])
    )
    joined_df = join_many_to_many(left, right, "a", "b", rows_per_task=100)
    assert_same_rows(joined_df, left.join(right, expr("a = b")))
    partition_sizes = [
        size for _, size in tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_many_to_many_join_splits_any_number_of_hot_keys(spark):
    ids_df = spark.range(0, 1500 * 24, 1, 4)
    left = ids_df.selectExpr("id % 1500 AS a", "id AS i")
    right = ids_df.selectExpr("id % 1500 AS b", "id AS j")
    joined_df = join_many_to_many(left, right, "a", "b", rows_per_task=36).withColumn(
        "task", spark_partition_id()
    )
    key_stats = tuples(
        joined_df.groupBy("a").agg(count("*"), F.size(collect_set("task")))
    )
    assert len(key_stats) == 1500 and all(
        num_rows == 24 * 24 and num_tasks > 1 for _, num_rows, num_tasks in key_stats
    )


def test_lookup_skew_threshold_scales_with_shuffle_partitions(wide_spark):
    session = derived_session(wide_spark, {"spark.sql.shuffle.partitions": "5000"})
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    df = session.range(0, 10**6, 1, 2).selectExpr("IF(id < 500, -1, id) AS key")
    assert "_salt" in plan_of(lookup_join(df, session.range(-1, 9).toDF("key"), "key"))


@pytest.mark.parametrize("everything", ["ALL", "All"])
def test_both_spellings_of_all_disable_filtering(spark, everything):
    df = make_df(spark, "kind string", [("a",), (None,)])
    assert (
        filter_by_choices(df, {"kind": [everything]}).count()
        == apply_slicers(df, {"kind": everything}).count()
        == 2
    )


def test_day_sets_span_block_boundaries_and_unix_epoch(spark):
    epoch_offset = -20089
    epoch_days = [-65, -64, -1, 0, 63, 64, 5000]
    rows = [("k", day(epoch_offset + n), n) for n in epoch_days * 2]
    df = make_df(spark, "key string, day date, n int", [*rows, ("k", None, 1)])
    day_sets_df = collect_day_sets(
        df, ["key"], "day", every="true", odd="n % 2 <> 0", none="n = NULL"
    )
    assert tuples(day_sets_df) == [("k", epoch_days, [-65, -1, 63], [])]


def test_summaries_combine_into_one_row(spark):
    df = combine_summaries(
        spark.range(5).selectExpr("count(*) AS n"),
        spark.range(0).selectExpr("max(id) AS top"),
    )
    assert df.columns == ["n", "top"] and tuples(df) == [(5, None)]


def test_global_rank_avoids_single_partition_shuffle(wide_spark):
    rng = random.Random(1)
    rows = [(rng.choice([0, 0, 0, 5, 9]), i) for i in range(2000)]
    ranked_df = ordering.with_rank(
        make_df(wide_spark, "score int, id int", rows), [desc("score"), "id"], "rank"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert sorted(tuples(ranked_df)) == [
        (rank, *row) for rank, row in enumerate(sorted_rows, start=1)
    ]
    assert len(ranked_df.inputFiles()) > 4 and "SinglePartition" not in plan_of(
        ranked_df
    )


def test_running_sums_span_range_partitions_of_skewed_group(wide_spark):
    rng = random.Random(2)
    groups = ["hot", "hot", "hot", None, "a", "z"]
    rows = [(rng.choice(groups), i, rng.choice([None, -1, 2, 7])) for i in range(900)]
    df = make_df(wide_spark, "g string, i int, v int", rows)
    result_df = ordering.with_running_sums(df, ["i"], {"s": col("v")}, within=["g"])
    expected = []
    for group in set(groups):
        group_rows = [row for row in rows if row[0] == group]
        running_sums = list(accumulate(value or 0 for _, _, value in group_rows))
        expected += [
            (*row, running_sum, running_sums[-1])
            for row, running_sum in zip(group_rows, running_sums)
        ]
    assert_same_rows(result_df, expected)


def test_top_rows_are_limited_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS g")
    top_df = ordering.get_top_rows(df, [desc("id")], 2, "rank")
    per_group_df = ordering.get_top_rows_per_group(df, ["g"], [desc("id")], 1, "rank")
    assert tuples(top_df) == [
        (1, 99, 1),
        (2, 98, 0),
    ] and "TakeOrderedAndProject" in plan_of(top_df)
    assert sorted(tuples(per_group_df)) == [
        (98, 0, 1),
        (99, 1, 1),
    ] and "WindowGroupLimit" in plan_of(per_group_df)


def test_custom_sort_key_puts_unlisted_values_last(spark):
    df = make_df(spark, "tier string", [("low",), ("odd",), ("high",)])
    assert tuples(
        df.orderBy(ordering.custom_sort_key(col("tier"), ["high", "low"]))
    ) == [("high",), ("low",), ("odd",)]


@pytest.mark.parametrize("max_listed", [2, 3])
def test_semi_join_uses_equivalent_filter_for_small_key_sets(spark, max_listed):
    df = make_df(spark, "k int", zip([1, 1, 2, None]))
    keys_df = make_df(spark, "k bigint", zip([1, 2**40, None]))
    matched_df = semi_join_keys(df, keys_df, max_listed)
    assert tuples(matched_df) == [(1,), (1,)] and ("Join" in plan_of(matched_df)) == (
        max_listed < 3
    )
    assert semi_join_keys(df, keys_df.limit(0)).isEmpty()


@pytest.mark.parametrize("bins", [4096, 4])
def test_grouped_quantiles_match_numpy(wide_spark, bins):
    rng = random.Random(3)
    values = {
        "hot": [rng.choice([5.0, rng.random()]) for _ in range(800)],
        "two": [1.0, 4.0],
        None: [7.0],
    }
    df = make_df(
        wide_spark,
        "g string, v double",
        [(g, v) for g in values for v in [*values[g], None]],
    )
    probabilities = {"low": 0.0, "p10": 0.1, "median": 0.5, "high": 1.0}
    expected = [
        (g, len(v), *map(float, np.quantile(v, list(probabilities.values()))))
        for g, v in values.items()
    ]
    assert_same_rows(
        quantiles.compute_quantiles(df, "v", probabilities, ["g"], bins), expected
    )


def test_grouped_quantiles_are_exact_for_extreme_and_adjacent_doubles(spark):
    values = {
        "extreme": [
            -np.inf,
            -1.7e308,
            -5e-324,
            0.0,
            5e-324,
            1e-300,
            1.7e308,
            np.inf,
            np.inf,
        ],
        "adjacent": [1 + step * 2.0**-52 for step in range(101)],
        "tiny": [10.0**-power for power in range(300, 99, -1)],
    }
    df = make_df(
        spark,
        "`a.group` string, low double",
        [(g, v) for g in values for v in values[g]],
    ).repartition(3)
    result_df = quantiles.compute_quantiles(
        df, "low", {f"q{n}": n / 4 for n in range(5)}, ["a.group"]
    )
    assert sorted(tuples(result_df)) == sorted(
        (g, len(v), *v[:: len(v) // 4]) for g, v in values.items()
    )
    assert quantiles.compute_quantiles(
        df.limit(0), "low", {"median": 0.5}, ["a.group"]
    ).isEmpty()


def test_median_of_large_group_materializes_few_bins(spark, monkeypatch):
    captured_dfs = []
    materialize = quantiles.materialize
    monkeypatch.setattr(
        quantiles,
        "materialize",
        lambda df: captured_dfs.append(materialize(df)) or captured_dfs[-1],
    )
    input_df = spark.range(3_000_000).selectExpr("id * 7919 % 3000000 AS v")
    assert tuples(quantiles.compute_quantiles(input_df, "v", {"median": 0.5})) == [
        (3_000_000, 1_499_999.5)
    ]
    assert sum(df.count() for df in captured_dfs) < 10


@pytest.mark.parametrize(
    "size, bins", [(0, 4096), (1, 4096), (6, 4096), (30_000, 4096), (30_000, 4)]
)
def test_money_percentiles_are_exact_at_any_size(wide_spark, size, bins):
    rng = random.Random(size)
    cents = {"spread": [rng.randrange(-(10**9), 10**11) for _ in range(size)]}
    cents["tied"] = [rng.choice([0, 0, 0, 101]) for _ in range(size)]
    amounts = ([Decimal(value) / 100 for value in values] for values in cents.values())
    df = make_df(
        wide_spark, "spread decimal(18,2), tied decimal(18,2)", zip(*amounts)
    ).repartition(5)
    percentiles = quantiles.compute_money_percentiles(df, list(cents), 0.75, bins)
    for name, values in cents.items():
        assert Fraction(percentiles[name]) == (
            Fraction(np.quantile(values, 0.75)) / 100 if values else 0
        )


@pytest.mark.parametrize("probability", [0.0, 0.1, 0.5, 0.999, 1.0])
def test_money_percentiles_are_exact_beyond_double_precision(spark, probability):
    cents = sorted([-5, 0, 0, *(10**25 + i * i for i in range(200)), 10**26])
    df = make_df(
        spark,
        "amount decimal(30,2)",
        [(None,), *((Decimal(value).scaleb(-2),) for value in cents)],
    )
    lower_index, weight = divmod(Fraction(repr(probability)) * (len(cents) - 1), 1)
    expected = cents[lower_index] + weight * (
        cents[lower_index + bool(weight)] - cents[lower_index]
    )
    assert (
        Fraction(
            quantiles.compute_money_percentiles(df, ["amount"], probability, bins=16)[
                "amount"
            ]
        )
        == expected / 100
    )


def test_percentile_of_large_input_needs_few_passes_and_no_sort(spark, monkeypatch):
    input_df = spark.range(3_000_001).selectExpr(
        "CAST(id * 7919 % 3000001 AS DECIMAL(18,2)) AS amount"
    )
    plans = []
    collect = type(input_df).collect
    monkeypatch.setattr(
        type(input_df), "collect", lambda df: plans.append(plan_of(df)) or collect(df)
    )
    assert quantiles.compute_money_percentiles(input_df, ["amount"], 0.75) == {
        "amount": 2_250_000
    }
    assert len(plans) <= 3 and not any(
        "Sort" in plan or "rangepartitioning" in plan for plan in plans
    )


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, id) AS x")
    sample = Counter(tuples(repeatable_sample(df, 600, seed=7)))
    assert sample == Counter(
        tuples(repeatable_sample(df.orderBy(desc("x")).repartition(5), 600, seed=7))
    )
    assert sample != Counter(tuples(repeatable_sample(df, 600, seed=8)))
    assert sample.total() == 600 and sample <= Counter(tuples(df))
    assert 160 <= sample[(None,)] <= 240


def test_sample_of_small_table_returns_all_rows(spark):
    df = make_df(spark, "x int", [(1,), (1,), (None,), (2,)])
    assert_same_rows(repeatable_sample(df, 4, seed=1), df)


def test_connected_components_of_long_chain_star_and_isolated_nodes(wide_spark):
    chain = random.Random(4).sample(range(100, 220), 120)
    star = list(range(300, 400))
    edges = [*pairwise(chain), *((350, node) for node in star), (1, 2), (2, 1), (5, 5)]
    groups = [chain, star, [1, 2], [5], [6]]
    nodes_df = make_df(
        wide_spark, "bin int", [(node,) for group in groups for node in group]
    )
    components_df = find_connected_components(
        nodes_df, make_df(wide_spark, "here int, there int", edges)
    )
    assert_same_rows(
        components_df,
        [(node, min(group), len(group)) for group in groups for node in group],
    )


def test_connected_components_merge_across_chunks_within_task(spark):
    session = derived_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    )
    edges_df = session.range(20).selectExpr("id", "id + 2")
    components_df = find_connected_components(session.range(22), edges_df, chunk_size=8)
    assert_same_rows(components_df, [(node, node % 2, 11) for node in range(22)])


def test_numeric_conversion_requires_90_percent_parseable_rows(spark):
    df = spark.range(100).selectExpr(
        "id",
        "IF(id < 90, CAST(id AS STRING), 'n/a') AS `nine.ty`",
        "IF(id < 89, CAST(id AS STRING), NULL) AS fewer",
    )
    converted_df, stats_df = cleaning.convert_numeric_columns(df)
    assert converted_df.dtypes == [
        ("id", "bigint"),
        ("nine.ty", "double"),
        ("fewer", "string"),
    ]
    assert tuples(stats_df) == [
        ("nine.ty", 100, 90, True, 0.0, 89.0),
        ("fewer", 100, 89, False, None, None),
    ]
    assert tuples(converted_df.filter("id IN (3, 95)")) == [
        (3, 3.0, "3"),
        (95, None, None),
    ]


def test_empty_rows_and_columns_are_dropped(spark):
    rows = [
        ("a", None, None),
        ("", float("nan"), None),
        (" ", None, None),
        (None, 0.0, ""),
    ]
    df = cleaning.drop_empty_columns(
        cleaning.drop_empty_rows(make_df(spark, "t string, n double, e string", rows))
    )
    assert tuples(df) == [("a", None), (" ", None), (None, 0.0)]


@pytest.mark.parametrize(
    "choice, kept",
    [(None, 4), ([], 4), ("All", 4), ("a", 1), (["a", "b"], 2), ("A", 0)],
)
def test_filter_by_choices_keeps_matching_rows(spark, choice, kept):
    df = make_df(spark, "maker string", [("a",), ("b",), ("c",), (None,)])
    assert filter_by_choices(df, {"maker": choice}).count() == kept


def test_slicers_ignore_all_wildcard_and_missing_columns(spark):
    df = make_df(
        spark, "year int, season string", [(1, "s"), (2, None), (3, "s"), (None, "s")]
    )
    filtered_df = apply_slicers(df, {"year": (2, 3), "season": "ALL", "absent": "x"})
    assert by_key(filtered_df, "year", "season") == {2: None, 3: "s"}

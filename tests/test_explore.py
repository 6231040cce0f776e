"""Tests for chart transformation limits, options and edge cases."""

from collections import Counter
from statistics import fmean, pstdev

import pytest

from tallyworks.explore import athletes, charts, profiling, queries
from tallyworks.sources.errors import SourceError
from tallyworks.sources.schemas import INVENTORY_FACT_DATES, SCHEMAS
from tests.support import (
    assert_same_rows,
    by_key,
    data_folder,
    make_df,
    plan_of,
    sql_rows,
    tuples,
    write_parquet,
)


def test_histogram_bins_are_left_inclusive_and_last_bin_includes_max(spark):
    df = make_df(
        spark,
        "x double",
        [(tenths / 10,) for tenths in range(1, 12)] + [(None,), (float("nan"),)],
    )
    assert by_key(
        charts.histogram(df, "x", bins=10), "bin", "entries"
    ) == dict.fromkeys(range(1, 10), 1) | {10: 2}


def test_histogram_uses_one_bin_for_constant_column_and_counts_strings_by_value(spark):
    df = make_df(spark, "x int, word string", [(4, "a"), (4, "a"), (4, None), (9, "b")])
    assert tuples(charts.histogram(df, "x", slicers={"word": "a"})) == [
        (1, "ALL", 4.0, 4.0, 2)
    ]
    assert_same_rows(charts.histogram(df, "word", "x"), [("a", "4", 2), ("b", "9", 1)])


@pytest.mark.parametrize(
    "levels, in_bars, in_histogram",
    [(12, 12, 12), (13, 1, 13), (40, 1, 40), (41, 1, 1)],
)
def test_series_collapse_into_one_above_cardinality_limit(
    spark, levels, in_bars, in_histogram
):
    df = spark.range(levels).selectExpr("id", "'all' AS kind", "1D AS x")
    assert charts.category_measures(df, "kind", "x", "id").count() == in_bars
    assert charts.histogram(df, "x", "id").count() == in_histogram


@pytest.mark.parametrize(
    "chart", [charts.category_measures, charts.box_statistics, charts.scatter_points]
)
def test_non_numeric_measure_raises_type_error(spark, chart):
    with pytest.raises(TypeError, match="must be numeric"):
        chart(make_df(spark, "x int, word string", []), "x", "word")


def test_dashboard_skips_panels_with_missing_columns(spark):
    panels_df = athletes.dashboard(
        make_df(spark, "sport string, medal string", [("Luge", "Gold"), ("Luge", None)])
    )
    cards = [
        ("cards", name, "", value)
        for name, value in {"rows": 2, "athletes": 2, "teams": 0, "medals": 1}.items()
    ]
    assert_same_rows(panels_df, [*cards, ("top_sports", "Luge", "", 2)])


def test_dashboard_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(SourceError, match="athlete_entries"):
        queries.athlete_dashboard_refresh(spark, str(tmp_path))


def test_leaderboard_filters_are_pushed_down(spark, small_dir):
    leaderboard_df = queries.medal_leaderboard(
        spark, small_dir, (1950, 2000), "Gold", "Winter", top=10
    )
    predicate = "medal = 'Gold' AND season = 'Winter' AND games_year BETWEEN 1950 AND 2000 AND noc IS NOT NULL"
    expected_sql = f"SELECT noc, count(*) FROM athlete_entries WHERE {predicate} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
    assert tuples(leaderboard_df, "noc", "medals") == sql_rows(expected_sql, small_dir)
    assert "PushedFilters: [IsNotNull" in plan_of(
        leaderboard_df
    ) and "athlete_name" not in plan_of(leaderboard_df)
    assert queries.medal_leaderboard(spark, small_dir, season="Spring").isEmpty()
    with pytest.raises(ValueError, match="sizes"):
        queries.medal_leaderboard(spark, small_dir, top=15)


def test_patient_filters_match_normalized_codes(spark, messy_dir):
    panels_df = queries.patient_dashboard_refresh(
        spark, messy_dir, sexes=[1], chest_pains=[]
    )
    ((male_count,),) = sql_rows(
        "SELECT count(*) FROM patient_records WHERE sex IN ('1', ' 1', '1.0')",
        messy_dir,
    )
    assert tuples(
        panels_df.filter("category = 'sex'"),
        "category_label",
        "code_count",
        "share_pct",
    ) == [("Male", male_count, 100)]


def test_profile_supports_complex_binary_and_timestamp_columns(spark):
    df = spark.range(4).selectExpr(
        "array(id % 2) AS `a.list`",
        "map('k', id) AS pairs",
        "unhex('FF') AS raw",
        "timestamp_seconds(id) AS at",
    )
    distinct_counts = by_key(profiling.profile(df), "column_name", "distinct_count")
    assert distinct_counts == {"a.list": 2, "pairs": 4, "raw": 1, "at": 4}


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir", "empty_dir"])
def test_cardinality_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts_sql = " UNION ALL ".join(
        f"SELECT '{table}', '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}) FROM {table}"
        for table in INVENTORY_FACT_DATES
        for name in SCHEMAS[table].names
    )
    estimates = sorted(tuples(queries.approx_column_cardinality(spark, data_dir)))
    for (*actual, estimate), (*expected, distinct_count) in zip(
        estimates, sorted(sql_rows(counts_sql, data_dir)), strict=True
    ):
        assert (
            actual == expected
            and abs(estimate - distinct_count) <= 0.05 * distinct_count
        )


def test_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    unique_df = spark.range(0, 200_000, 1, 1)
    duplicated_df = spark.range(400_000, 0, -1, 7).selectExpr("id % 200000 AS id")
    ((estimate,),) = tuples(
        profiling.estimate_cardinality(unique_df), "distinct_estimate"
    )
    assert tuples(
        profiling.estimate_cardinality(duplicated_df), "distinct_estimate"
    ) == [(estimate,)]
    assert estimate == pytest.approx(200_000, rel=0.03)


def test_tidy_table_drops_blank_rows_and_columns_and_casts_numbers(
    spark, tmp_path, empty_dir
):
    rows = [("A4", " 1.5", None), ("", None, ""), ("Z3", "2e1", None)]
    write_parquet(
        tmp_path / "cars.parquet", "model string, price string, notes string", rows
    )
    assert tuples(queries.tidy_table(spark, str(tmp_path), "cars")) == [
        ("A4", 1.5),
        ("Z3", 20.0),
    ]
    assert queries.tidy_table(spark, empty_dir).isEmpty()


def test_scatter_sample_is_representative_of_finite_points(spark):
    data_dir = data_folder("sf0.1")
    population_sql = "SELECT height, weight, sex FROM athlete_entries WHERE isfinite(height) AND isfinite(weight)"
    population = sql_rows(population_sql, data_dir)
    sample = tuples(queries.height_weight_sample(spark, data_dir))
    assert len(sample) == 8000 and Counter(sample) <= Counter(population)
    (*measures, sexes), (*sample_measures, sample_sexes) = zip(*population), zip(
        *sample
    )
    for values, sample_values in zip(measures, sample_measures):
        assert abs(fmean(sample_values) - fmean(values)) < 0.06 * pstdev(values)
    assert (
        abs(sample_sexes.count("F") / len(sample) - sexes.count("F") / len(population))
        < 0.03
    )

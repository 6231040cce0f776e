"""Tests for parsing, rounding, label and column name helpers."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from pyspark.sql.functions import col

from tallyworks.functions import numbers, packing, text
from tallyworks.functions.names import column, deduplicate_names
from tests.support import by_key, make_df, tuples


def apply_to_values(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(function(col("value"))).collect()]


def test_parse_number_accepts_only_finite_decimal_literals(spark):
    valid = {".5": 0.5, "+7": 7.0, "1.2e1": 12.0, "  -3. ": -3.0, "1E-2": 0.01}
    invalid = [
        "",
        " ",
        "NaN",
        "inf",
        "12d",
        "1f",
        "1,204.5",
        "1e999",
        "0x10",
        "1\n",
        "\t1",
        "٣",
        "1 2",
        "e5",
        None,
    ]
    assert apply_to_values(spark, numbers.parse_number, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_integer_codes_map_to_labels_or_fall_back_to_digits(spark):
    raw = ["1", " 1", "1.0", "-0", "7", "-1", "1e20", "0.5", "?", None]
    labels = apply_to_values(
        spark,
        lambda value: text.code_label(numbers.parse_code(value), ("No", "Yes")),
        raw,
    )
    assert labels == [
        "Yes",
        "Yes",
        "Yes",
        "No",
        "7",
        "-1",
        "1" + "0" * 20,
        "<NA>",
        "<NA>",
        "<NA>",
    ]


def test_rounded_ratio_matches_exact_half_up_rounding(spark):
    numerators = [0, 1, -1, 201, -201, 1005, 2675, 10**15 + 5, 4_999_999_999]
    denominators = [0, 3, 8, -8, 200, 1000, -1000, 10**12]
    df = make_df(spark, "top bigint, bottom bigint", product(numerators, denominators))
    for numerator, denominator, actual in tuples(
        df.select("*", numbers.rounded_ratio("top", "bottom"))
    ):
        assert actual == (
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if denominator
            else None
        )


def test_round_score_rounds_half_up_despite_floating_point_error(spark):
    inexact_score = 12.344999999999997
    assert apply_to_values(
        spark, lambda _: numbers.round_score("value", 2), [inexact_score], "double"
    ) == [Decimal("12.35")]


def test_stable_sum_preserves_ties_and_extreme_values(spark):
    values = [
        ("a", 0.1),
        ("a", 0.2),
        ("b", 0.3),
        ("c", None),
        ("d", 1e300),
        ("d", 1.0),
        ("e", 1e-20),
    ]
    sums_df = (
        make_df(spark, "key string, value double", values)
        .groupBy("key")
        .agg(numbers.stable_sum(col("value")))
    )
    assert by_key(sums_df.toDF("key", "sum"), "key", "sum") == {
        "a": 0.3,
        "b": 0.3,
        "c": 0,
        "d": 1e300,
        "e": 1e-20,
    }


def test_packed_integer_pairs_preserve_sort_order_and_round_trip(spark):
    pairs = list(product([-(2**31), -1, 0, 1, 2**31 - 1], repeat=2))
    packed_df = make_df(spark, "a int, b int", reversed(pairs)).selectExpr(
        f"{packing.pack('a', 'b')} AS packed"
    )
    assert (
        tuples(
            packed_df.orderBy("packed").selectExpr(
                packing.unpack_first_sql("packed"), packing.unpack_second_sql("packed")
            )
        )
        == pairs
    )


def test_is_blank_matches_null_empty_and_unicode_whitespace(spark):
    df = make_df(
        spark,
        "value string",
        [(value,) for value in (None, "", " \t\n", " \u3000", "\u200b", " x ")],
    )
    assert (
        tuples(df.selectExpr(text.is_blank_sql(df.schema["value"])))
        == [(True,)] * 4 + [(False,)] * 2
    )


def test_parse_iso_date_accepts_only_complete_valid_dates(spark):
    raw = [
        "2024-02-29",
        "2023-02-29",
        "2024",
        "2024-1-5",
        "2024-01-05 10:00",
        "0000-01-01",
    ]
    assert (
        apply_to_values(spark, text.parse_iso_date, raw)
        == [date(2024, 2, 29)] + [None] * 5
    )


def test_display_formats(spark):
    assert apply_to_values(
        spark, text.money_text, ["1234567.5", "0"], "decimal(18,2)"
    ) == ["$1,234,567.50", "$0.00"]
    assert apply_to_values(
        spark, text.percent_text, ["37.5", "0"], "decimal(18,2)"
    ) == ["37.50%", "0.00%"]


def test_column_names_are_escaped_and_deduplicated(spark):
    assert tuples(spark.range(1).toDF("a.`b` c").select(column("a.`b` c"))) == [(0,)]
    assert deduplicate_names(["id", "ID", "id_2", "x"]) == ["id", "ID_2", "id_2_2", "x"]

"""Tests for collocation mining against a brute-force phrase count."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyworks.llm import duckdb_sql, queries
from tallyworks.llm.collocations import (
    CollocationPolicy,
    association_score,
    mine_collocations,
)
from tallyworks.llm.phrase_graph import TaskSizing, build_graph
from tallyworks.llm.string_counts import find_frequent_keys
from tests.llm.corpus import ODD_TEXTS
from tests.support import assert_matches_sql, assert_same_rows, make_df, plan_of, tuples

TEXTS = "lang string, text string"


def reference_collocations(rows, top, policy):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]",
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            for size in range(1, policy.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[i:] for i in range(size)))
                )
    result = []
    for lang, counts in counts_by_lang.items():
        candidates = [
            phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= policy.min_count
        ]
        fragments = {
            subphrase
            for phrase in candidates
            for subphrase in (
                phrase[i:j]
                for i in range(len(phrase))
                for j in range(i + 2, len(phrase) + 1)
            )
            if subphrase != phrase
            and 100 * counts[phrase] >= policy.fragment_percent * counts[subphrase]
        }
        total, scored = (
            sum(count for phrase, count in counts.items() if len(phrase) == 1),
            [],
        )
        for phrase in set(candidates) - fragments:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, k, left, right = min(
                (10**6 * counts[phrase] ** 2 // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (" ".join(phrase), counts[phrase], left, right, total, score, k)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], start=1)]
    return result


def random_repetitive_text(rng):
    """Generate text from a small vocabulary so that many phrases repeat, overlap and tie."""
    parts = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "Ａ",
        "\U0001f600",
        "x\x00",
        "new york",
        "as well as",
        "p q r s t u v",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\x0b", "\r\n", "\xa0"]
    return "".join(
        rng.choice(parts) + rng.choice(separators) for _ in range(rng.randrange(40))
    )


@pytest.mark.parametrize(
    "session, top, policy, sizing",
    [
        ("spark", 2000, CollocationPolicy(), TaskSizing()),
        (
            "wide_spark",
            40,
            CollocationPolicy(4, 3, 80),
            TaskSizing(bucket_bytes=1 << 20, fan_out=3),
        ),
        ("spark", 5000, CollocationPolicy(2, 1), TaskSizing()),
    ],
)
def test_matches_reference_with_edge_cases_and_conflicting_columns(
    request, session, top, policy, sizing
):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "und", "", "two words", "é"]), random_repetitive_text(rng))
        for _ in range(600)
    ]
    rows += [("odd", text) for text in ODD_TEXTS] * 10 + [
        ("long", "ha " * 200_000),
        ("silent", None),
    ]
    conflicting_columns = dict.fromkeys(
        ["phrase", "count", "label", "rank", "key"], lit(1)
    )
    documents_df = make_df(spark, TEXTS, rows).withColumns(conflicting_columns)
    result_df = mine_collocations(documents_df, top, policy, sizing).drop("path_words")
    assert_same_rows(result_df, reference_collocations(rows, top, policy))


def test_empty_input_returns_no_collocations(spark):
    assert mine_collocations(make_df(spark, TEXTS, []), 10).collect() == []


def test_compacts_unary_paths_up_to_branches_and_segment_boundaries(spark):
    passage = [f"w{i}" for i in range(20)]
    rows = [("en", " ".join(passage))] * 3 + [
        ("en", "w5 w6 elsewhere"),
        ("en", "w12 w13. w14"),
    ]
    graph = build_graph(make_df(spark, TEXTS, rows), order=3, min_count=2)
    assert_same_rows(
        graph.paths,
        [("en", path, 3) for path in (passage[:7], passage[5:14], passage[12:])],
    )
    counts = dict(tuples(graph.nodes, "phrase", "count"))
    assert [
        counts[phrase]
        for phrase in ("", "w5 w6", "w12 w13", "w13 w14", "w18 w19", "w14")
    ] == [66, 4, 4, 3, 3, 4]


def test_sums_hot_keys_with_multi_stage_aggregation(spark):
    def count_keys(batch):
        for row_id in batch["id"].to_pylist():
            yield pa.table(
                {
                    "key": ["everywhere", "", f"pair {row_id // 2}", f"lone {row_id}"],
                    "count": [5, 1, 1, 1],
                }
            )

    totals_df = find_frequent_keys(
        spark.range(0, 40, 1, 10), count_keys, min_count=2, buckets=8, fan_out=2
    )
    assert plan_of(totals_df).count("Exchange") == 3
    assert dict(tuples(totals_df)) == {"everywhere": 200, "": 40} | {
        f"pair {i}": 2 for i in range(20)
    }


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10**16 - 1
    cases = [
        (big, big, big),
        (big - 1, big, big - 1),
        *((3 * 10**12, 9 * 10**12 + delta, 10**13) for delta in (0, 1)),
    ]
    scored_df = make_df(spark, "a bigint, l bigint, r bigint", cases).select(
        "*", association_score("a", "l", "r")
    )
    assert_same_rows(
        scored_df, [(a, x, y, 10**6 * a * a // (x * y)) for a, x, y in cases]
    )


def test_matches_sql_on_sample_documents(spark, medium_dir):
    result_df = queries.phrase_collocations(spark, medium_dir).drop("cut", "path_words")
    assert_matches_sql(result_df, duckdb_sql.PHRASE_COLLOCATIONS, medium_dir)

"""Tests for benchmark leak detection against brute-force edit distance."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import cgk, queries
from tallyworks.llm.decontamination import LeakPolicy, drop_contaminated, with_leaks
from tallyworks.llm.texts import hash_words
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, apply_random_edits, random_text
from tests.support import assert_same_rows, by_key, make_df, plan_of, tuples

BENCHMARK = "item_id bigint, text string"


def reference_edit_distances(item, passage):
    """Return the minimum edit distance at each end position in the passage, allowing any start position."""
    row = [0] * (len(passage) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, word in enumerate(passage):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[1:]


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(500):
        item, passage = (rng.choices(range(3), k=rng.randint(1, 80)) for _ in range(2))
        distances = reference_edit_distances(item, passage)
        assert cgk.best_match(item, passage) == (
            min(distances),
            distances.index(min(distances)),
        )


@pytest.mark.parametrize("window", cgk.WINDOW_SIZES)
def test_batch_embedding_matches_per_window_walk(window):
    rng = np.random.default_rng(window)
    planes = rng.integers(256, size=(8, 600), dtype=np.uint8)
    for _ in range(20):
        walk = cgk.SampledWalk(window, rng)
        keys, positions = walk.follow(planes, np.arange(500))
        assert (walk.all_keys(planes)[positions[0]] == keys).all()


@pytest.mark.parametrize("share", [0.05, LeakPolicy().max_edit_share, 0.25])
def test_meets_recall_target_at_max_edit_distance(share):
    rng, policy = random.Random(2), LeakPolicy(share)
    items = [random_text(rng, rng.randint(5, 120)) for _ in range(400)]
    copies = [
        apply_random_edits(rng, item, int(share * len(item.split())))
        for item in items * 3
    ] + items
    index = cgk.ItemIndex(
        *hash_words(pa.array(items)), share, policy.recall, policy.seed
    )
    texts = [f"{random_text(rng, 9)} {copy} {random_text(rng, 9)}" for copy in copies]
    matches = index.matches(*hash_words(pa.array(texts)))
    detected = [i % 400 in match for i, match in enumerate(matches)]
    assert np.mean(detected[:1200]) >= policy.recall - 0.015 and all(detected[1200:])


@pytest.mark.parametrize("index_bytes", [10**6, 900])
def test_leaks_match_brute_force_search(spark, index_bytes):
    rng = random.Random(3)
    items = dict(
        enumerate(random_text(rng, length) for length in (5, 9, 14, 20, 33, 70))
    )
    texts = [
        f"{random_text(rng, rng.choice([0, 12]))} {apply_random_edits(rng, item, edits)} {random_text(rng, rng.choice([0, 12]))}"
        for item in items.values()
        for edits in (0, 1, 2, len(item.split()) // 3)
    ]
    texts += [f"{items[1]} {items[3]} {items[1]}", items[5][:300], items[5][300:]]
    expected = {}
    for doc_id, text in enumerate(texts):
        distances = {
            item_id: reference_edit_distances(item.split(), text.split())
            for item_id, item in items.items()
        }
        best_matches = [
            (item_id, min(row), row.index(min(row)))
            for item_id, row in distances.items()
        ]
        expected[doc_id] = [
            match
            for match in best_matches
            if match[1] <= 0.15 * len(items[match[0]].split())
        ]

    documents_df = make_df(spark, DOCUMENTS, enumerate(texts))
    benchmark_df = make_df(spark, BENCHMARK, items.items())
    result_df = with_leaks(
        documents_df, benchmark_df, LeakPolicy(0.15, 0.999, index_bytes)
    )
    assert by_key(
        result_df, "doc_id", "leaks"
    ) == expected and " Exchange" not in plan_of(result_df)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = random.Random(4)
    item = "Wie heißt die größte Stadt am Fluß, und warum?"
    benchmark_df = make_df(
        spark,
        BENCHMARK,
        [(1, item), (1, item), (None, "la " * 30), (3, None), (4, ""), (5, "?!")],
    )
    contaminated = [
        f"{random_text(rng, 300_000)}\n{item.upper().replace(' ', '!! ')}",
        "La. " * 20_000,
    ]
    clean_rows = [(None, text, "kept") for text in ODD_TEXTS * 2]
    df = make_df(
        spark,
        f"{DOCUMENTS}, leaks string",
        clean_rows + [(7, text, None) for text in contaminated],
    )
    assert_same_rows(drop_contaminated(df, benchmark_df), clean_rows)
    actual = tuples(with_leaks(df.filter("doc_id = 7"), benchmark_df), "leaks")
    assert actual == [([(1, 0, 300_008)],), ([(None, 0, 29)],)]
    assert (
        drop_contaminated(df.limit(0), benchmark_df).isEmpty()
        and with_leaks(df.limit(0), benchmark_df).isEmpty()
    )
    for unusable_benchmark_df in (
        benchmark_df.limit(0),
        benchmark_df.filter("item_id > 2"),
    ):
        assert drop_contaminated(df, unusable_benchmark_df).count() == df.count()


def test_short_items_require_exact_match(spark):
    benchmark_df = make_df(
        spark,
        BENCHMARK,
        enumerate(["Yes", "carpe diem", "veni vidi vici", "Who wrote Moby Dick?"], 1),
    )
    texts = [
        "so: WHO wrote moby-dick",
        "who wrote moby",
        "dick veni vidi",
        "vici diem carpe",
        "yes, veni vidi vici",
    ]
    documents_df = make_df(
        spark, DOCUMENTS, enumerate([*texts, "carpe diem", "who read moby dick"])
    ).coalesce(1)
    leaks = by_key(
        with_leaks(documents_df, benchmark_df, LeakPolicy(0.3)).filter(
            "size(leaks) > 0"
        ),
        "doc_id",
        "leaks",
    )
    assert leaks == {0: [(4, 0, 4)], 4: [(1, 0, 0), (3, 0, 3)], 5: [(2, 0, 1)]}
    assert (
        drop_contaminated(documents_df, benchmark_df, LeakPolicy(min_words=4)).count()
        == 6
    )


def test_shared_prompt_adds_no_verification_calls_and_preserves_recall(monkeypatch):
    rng = random.Random(5)
    calls = []
    original_best_match = cgk.best_match
    monkeypatch.setattr(
        cgk, "best_match", lambda *args: calls.append(1) or original_best_match(*args)
    )
    prompt = random_text(rng, 40)
    items = [f"{prompt} {random_text(rng, 20, 'bb')}" for _ in range(2000)]
    index = cgk.ItemIndex(*hash_words(pa.array(items)), 0.15, 0.98, 0)
    texts_with_prompt = [
        f"{random_text(rng, 99, 'bb')} {prompt} {random_text(rng, 99, 'bb')}"
        for _ in range(20)
    ]
    assert (
        index.matches(*hash_words(pa.array(texts_with_prompt))) == [{}] * 20
        and not calls
    )

    matches = index.matches(
        *hash_words(
            pa.array([apply_random_edits(rng, item, 9) for item in items[:200]])
        )
    )
    assert (
        sum(list(match) == [i] for i, match in enumerate(matches)) >= 195
        and len(calls) <= 200
    )


def test_leaks_match_substring_search_on_sample_documents(spark, medium_dir):
    items = tuples(spark.read.parquet(f"{medium_dir}/benchmark.parquet"))
    texts = by_key(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = {
        doc_id: sorted(
            item_id for item_id, item in items if item.casefold() in casefolded_text
        )
        for doc_id, casefolded_text in zip(texts, map(str.casefold, texts.values()))
    }
    assert any(expected.values())
    assert (
        by_key(queries.benchmark_leaks(spark, medium_dir), "doc_id", "item_ids")
        == expected
    )

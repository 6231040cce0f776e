"""Tests for near-duplicate classes against all-pairs weighted Jaccard similarity."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyworks.llm import near_duplicates, queries, weighted_minhash
from tallyworks.llm.arrays import lengths_to_offsets, hash_integers
from tallyworks.llm.near_duplicates import (
    DuplicatePolicy,
    drop_duplicates,
    assign_duplicate_classes,
)
from tallyworks.llm.shingles import build_shingle_profiles
from tallyworks.llm.weighted_minhash import WeightedSets, compute_band_keys
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, apply_random_edits, random_text
from tests.support import assert_same_rows, by_key, make_df, tuples


def weighted_shingles(texts, smoothing=DuplicatePolicy().idf_smoothing):
    counts = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\W_]+", text.casefold())
        counts[doc_id] = Counter(
            tuple(words[i : i + 5]) or text for i in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(shingle for count in counts.values() for shingle in count)
    pseudocount = 1 + smoothing * len(texts)
    idf = {
        shingle: 1 + math.log((len(texts) + pseudocount) / (count + pseudocount))
        for shingle, count in doc_freqs.items()
    }
    return {
        doc_id: {shingle: n * idf[shingle] for shingle, n in count.items()}
        for doc_id, count in counts.items()
    }


def brute_force_classes(texts):
    weights, classes = weighted_shingles(texts), {doc_id: {doc_id} for doc_id in texts}
    totals = {doc_id: sum(row.values()) for doc_id, row in weights.items()}
    for a, b in combinations(texts, 2):
        intersection = sum(
            min(weights[a][shingle], weights[b][shingle])
            for shingle in weights[a].keys() & weights[b].keys()
        )
        if intersection / (totals[a] + totals[b] - intersection) >= 0.8:
            merged = classes[a] | classes[b]
            classes |= dict.fromkeys(merged, merged)
    return [(doc_id, min(members), len(members)) for doc_id, members in classes.items()]


@pytest.mark.parametrize("seed", range(4))
def test_minhash_collision_rate_matches_weighted_jaccard(seed):
    rng = np.random.default_rng(seed)
    weights_a = rng.uniform(0.2, 30, 40)
    weights_b = weights_a * rng.uniform(0.5, 1.5, 40) ** seed
    unique_weights = np.array([0, 20.0 * seed])
    sets = WeightedSets(
        np.tile(hash_integers(np.arange(40)), 2),
        np.concatenate([weights_a, weights_b]),
        lengths_to_offsets([40, 40]),
        unique_weights,
    )
    similarity = np.minimum(weights_a, weights_b).sum() / (
        np.maximum(weights_a, weights_b).sum() + unique_weights.sum()
    )
    samples = compute_band_keys(sets, np.array([100, 101]), bands=3000, band_size=1)
    assert (samples[0] == samples[1]).mean() == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize("fan_out", [8, 2])
def test_weights_use_exact_document_frequencies_regardless_of_fan_out(
    wide_spark, fan_out
):
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=rng.randrange(60)))
        for doc_id in range(80)
    }
    expected = weighted_shingles(texts, smoothing=0)
    profiles = build_shingle_profiles(
        make_df(wide_spark, DOCUMENTS, texts.items()), 5, smoothing=0, fan_out=fan_out
    ).collect()
    totals = {
        row.doc_id: np.frombuffer(row.weights).sum() + row.own_weight
        for row in profiles
    }
    assert totals == pytest.approx(
        {doc_id: sum(row.values()) for doc_id, row in expected.items()}
    )


def test_classes_match_brute_force_near_similarity_threshold(wide_spark, monkeypatch):
    rng, texts = random.Random(2), []
    for length in (60, 90, 120):
        variants = [random_text(rng, length)]
        while len(variants) < 50:
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 2))
            )
        texts += variants
    texts += [texts[0]] * 110 + [
        f"{random_text(rng, 20)} {texts[60][:400]}" for _ in range(30)
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    calls = []
    original_stray_links = near_duplicates._stray_links
    monkeypatch.setattr(
        near_duplicates,
        "_stray_links",
        lambda *args: calls.append(1) or original_stray_links(*args),
    )
    classes_df = assign_duplicate_classes(
        make_df(wide_spark, DOCUMENTS, texts_by_id.items()),
        DuplicatePolicy(tile_bytes=50_000),
    )
    assert_same_rows(classes_df, brute_force_classes(texts_by_id))
    assert calls


def test_comparisons_scale_linearly_for_cluster_just_below_threshold(monkeypatch):
    comparison_counts = Counter()
    original_common_weights = weighted_minhash._common_weights

    def count_comparisons(sets, feature_ids, dense, rows):
        comparison_counts[len(sets.own_weights)] += len(rows)
        return original_common_weights(sets, feature_ids, dense, rows)

    monkeypatch.setattr(weighted_minhash, "_common_weights", count_comparisons)
    for size in (500, 1000, 2000):
        # Each page has 85 shared template features plus 15 that partially overlap with neighbouring pages.
        pages = [
            [*range(85), *range(100 + 4 * page, 115 + 4 * page)] for page in range(size)
        ]
        features = np.array(pages, np.uint64).ravel()
        sets = WeightedSets(
            features,
            np.ones(len(features)),
            lengths_to_offsets([100] * size),
            np.zeros(size),
        )
        edges = weighted_minhash.find_spanning_edges(
            sets, np.zeros((size, 1)), np.arange(size), np.zeros(size, bool), 0.8
        )
        assert len(edges) == size - 1
    assert all(comparison_counts[size] < 3 * size for size in (500, 1000, 2000))


def test_classes_match_brute_force_on_sample_documents(spark, small_dir):
    expected = brute_force_classes(
        by_key(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text")
    )
    assert any(size > 1 for *_, size in expected)
    assert_same_rows(
        queries.near_duplicate_classes(spark, small_dir),
        [(*row, row[0] == row[1]) for row in expected],
    )


def test_drop_duplicates_keeps_one_row_per_class_on_edge_cases(spark):
    rng = random.Random(3)
    long_text = random_text(rng, 60_000)
    repeated_text = random_text(rng, 30)
    null_id_text = random_text(rng, 30)
    unique_rows = [
        *enumerate(ODD_TEXTS[1:]),
        (50, long_text),
        (60, repeated_text),
        (60, "another text"),
        (None, null_id_text),
    ]
    duplicate_rows = [
        (20, None),
        (21, "?!"),
        (22, "X."),
        (51, apply_random_edits(rng, long_text, 99)),
        (60, repeated_text),
        (61, repeated_text),
    ]
    duplicate_rows += [(None, null_id_text), (None, repeated_text)]
    schema = f"{DOCUMENTS}, class_id string, row string, surplus string"
    df = make_df(
        spark, schema, [(*row, "a", "b", None) for row in duplicate_rows + unique_rows]
    )
    deduplicated_df = drop_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(deduplicated_df, [(*row, "a", "b", None) for row in unique_rows])


def test_returns_no_classes_when_all_doc_ids_are_null(spark):
    assert (
        tuples(
            assign_duplicate_classes(
                make_df(spark, DOCUMENTS, [(None, "a"), (None, "a")])
            )
        )
        == []
    )

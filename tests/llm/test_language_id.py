"""Tests for language filter error rates and accuracy on held-out text."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import queries
from tallyworks.llm.language_id import (
    LanguageFilters,
    ProfilePolicy,
    drop_unrecognised,
    train_language_filters,
    with_language,
)
from tests.llm.corpus import ODD_TEXTS, SYLLABLES, random_text
from tests.support import (
    assert_same_rows,
    by_key,
    make_df,
    plan_of,
    tuples,
    write_parquet,
)

LABELLED = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(1)
    rows = [
        (1, random_text(rng, 200, language), language)
        for language in [*SYLLABLES] * 15 + ["bb"]
    ]
    rows += [(None, text, None) for text in ODD_TEXTS] + [
        (2, None, "cc"),
        (3, "", "bb"),
        (4, "1 2", "dd"),
    ]
    return train_language_filters(make_df(spark, LABELLED, rows))


def test_filters_have_no_false_negatives_and_correct_for_false_positives():
    rng = np.random.default_rng(2)
    ngrams = rng.integers(2**40, size=(2, 11 * 4096), dtype=np.uint64)
    languages = np.arange(11 * 4096) % 11
    filters = LanguageFilters(
        list("abcdefghijk"), ngrams[0] | languages.astype(np.uint64) << 48, (5,)
    )
    seen_hits, unseen_hits = (
        np.unpackbits(filters.masks(batch), axis=0, bitorder="little")[:11]
        for batch in ngrams
    )
    assert seen_hits[languages, np.arange(len(languages))].all()
    assert unseen_hits.mean(axis=1) == pytest.approx(
        filters.false_positive_rates, rel=0.3
    )
    noise = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=400_000))
    assert (
        filters.shares(pa.array([noise])).max()
        < 0.2 * filters.false_positive_rates.min()
    )


def test_predicts_language_of_unseen_text_and_handles_edge_cases(spark, filters):
    rng = random.Random(3)
    expected = [
        (random_text(rng, 4, language).upper(), language)
        for language in [*SYLLABLES] * 30
    ]
    expected += [
        (f"{random_text(rng, 5000, 'aa')} {random_text(rng, 1000, 'cc') * 200}", "cc"),
        ("xxqq", "bb"),
        ("日本", "bb"),
    ]
    expected += [
        (text, "und") for text in (None, None, "", " \n", "12 ?!", "\U0001f600 €")
    ]
    df = make_df(
        spark,
        "text string, row string, score string",
        [(*row, "clash") for row in expected],
    )
    result_df = with_language(df, filters)
    assert result_df.columns == [
        "text",
        "row",
        "lang_pred",
        "score",
    ] and "Exchange" not in plan_of(result_df)
    actual = tuples(result_df, "row", "lang_pred", "score")
    assert [language for _, language, _ in actual] == [
        language for _, language in expected
    ]
    assert all(0.5 < score <= 1 for *_, score in actual[:91]) and all(
        score < 0.01 for *_, score in actual[91:]
    )
    assert with_language(df.limit(0), filters).isEmpty()


def reference_ngrams(text):
    words = re.findall("[a-z\xc0-\u1fff]+", text.lower().replace("ß", "ss"))
    padded = " ".join(["", *words, ""]).encode()
    return [
        padded[i : i + length]
        for length in (3, 5)
        for i in range(len(padded) - length + 1)
    ]


def exact_ngram_sets(rows, policy):
    counts = defaultdict(Counter)
    for _, text, language in rows:
        counts[language].update(reference_ngrams(text))
    totals, max_freqs = {
        language: count.total() for language, count in counts.items()
    }, Counter()
    profiles = {
        lang: Counter({ngram: n / totals[lang] for ngram, n in count.items()})
        for lang, count in counts.items()
    }
    for freqs in profiles.values():
        max_freqs |= freqs
    thresholds = {
        ngram: max(policy.min_share, policy.min_affinity * freq)
        for ngram, freq in max_freqs.items()
    }
    return {
        lang: {ngram for ngram, freq in freqs.items() if freq >= thresholds[ngram]}
        for lang, freqs in profiles.items()
    }


@pytest.mark.parametrize(
    "policy", [ProfilePolicy(), ProfilePolicy(min_share=2e-4, min_affinity=0.6)]
)
def test_scores_approximate_exact_ngram_set_scores(spark, small_dir, policy):
    rng = random.Random(5)
    rows = tuples(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text", "lang"
    )
    rows += [
        (None, f"{random_text(rng, 90, language)} {random_text(rng, 30)}", language)
        for language in [*SYLLABLES] * 9
    ]
    train_rows = rows[::2]
    test_rows = [row for row in rows[1::2] if len(set(reference_ngrams(row[1]))) > 300]
    ngram_sets = exact_ngram_sets(train_rows, policy)
    errors = []
    filters = train_language_filters(make_df(spark, LABELLED, train_rows), policy)
    for row in with_language(make_df(spark, LABELLED, test_rows), filters).collect():
        exact_scores = {
            lang: np.mean([ngram in ngrams for ngram in reference_ngrams(row.text)])
            for lang, ngrams in ngram_sets.items()
        }
        assert exact_scores[row.lang_pred] >= max(exact_scores.values()) - 0.02
        errors.append(row.score - exact_scores[row.lang_pred])
    assert (
        len(errors) > 80
        and max(map(abs, errors)) < 0.03
        and abs(np.mean(errors)) < 0.002
    )


def test_drops_texts_with_unrecognised_language(spark, filters):
    rng = random.Random(4)
    valid_rows = [
        (None, random_text(rng, 9, language), None) for language in SYLLABLES
    ] * 2
    invalid_rows = [
        (1, text, "aa")
        for text in (
            None,
            "",
            "404",
            rng.randbytes(99).hex(),
            "quite plainly English words",
        )
    ]
    assert_same_rows(
        drop_unrecognised(make_df(spark, LABELLED, valid_rows + invalid_rows), filters),
        valid_rows,
    )


def test_empty_filters_predict_und_and_drop_only_texts_without_letters(spark):
    df = make_df(spark, LABELLED, [(1, "words", None), (2, "42", None)])
    empty_filters = train_language_filters(df)
    assert (
        tuples(with_language(df, empty_filters), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert tuples(drop_unrecognised(df, empty_filters), "doc_id") == [(1,)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = tuples(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "text", "lang"
    )
    true_labels = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    relabelled = [
        (doc_id, text, "xx" if doc_id in true_labels else lang)
        for doc_id, text, lang in rows
    ]
    write_parquet(tmp_path / "documents.parquet", LABELLED, relabelled)
    predictions = by_key(
        queries.language_predictions(spark, str(tmp_path)).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert predictions.keys() == true_labels.keys() and "xx" not in predictions.values()
    assert len(predictions.items() & true_labels.items()) >= 0.98 * len(true_labels)

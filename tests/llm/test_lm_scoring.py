"""Tests for sharded language model scoring against a single-process reference model."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import lm_scoring, ppm, queries
from tallyworks.llm.arrays import sum_by_key
from tallyworks.llm.key_counts import TaskSizing
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, random_text
from tests.support import by_key, make_df, tuples


class ReferenceModel:
    """Standard prediction by partial matching (PPM) with set-based symbol exclusion, plus unigram counts."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.tokens = Counter(token for text in texts for token in self.split(text))
        for (context, symbol), count in Counter(
            event for text in texts for event in self.events(text)
        ).items():
            for start in range(order + 1):
                self.followers[context[start:]][symbol] += count

    @staticmethod
    def split(text):
        return [*(text or "").encode().lower().split(), None]

    def events(self, text):
        data = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1, set()
        for start in range(self.order + 1):
            counts = {
                byte: n
                for byte, n in self.followers[context[start:]].items()
                if byte not in excluded
            }
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def scores(self, text):
        counts = [self.tokens[token] for token in self.split(text)]
        total = self.tokens.total()
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(
                math.log10((count + 0.5) / (total + 0.5 * (len(self.tokens) + 1)))
                for count in counts
            ),
            sum(
                n * math.log10(self.probability(*event))
                for event, n in Counter(self.events(text)).items()
            ),
        )


def assert_scores(scores_df, rows, model):
    expected = sorted(
        ((doc_id, *model.scores(text)) for doc_id, text in rows),
        key=lambda row: str(row[:3]),
    )
    actual = sorted(
        tuples(scores_df, "doc_id", "n_tokens", "n_known", "base_score", "score"),
        key=lambda row: str(row[:3]),
    )
    assert actual == [
        (*row[:3], *(pytest.approx(value, rel=1e-9) for value in row[3:]))
        for row in expected
    ]


@pytest.mark.parametrize("context", [b"kaki", b"zzka", b"zzzz", b"\xff" * 4])
def test_probabilities_sum_to_one_for_each_context(context):
    ((ngrams, _),) = ppm.extract_ngrams(
        pa.array([random_text(random.Random(1), 300)]), 4
    )
    counts, pair_counts = (
        sum_by_key(keys, np.ones(len(ngrams)))
        for keys in (ngrams, ppm.get_last_byte_pair(ngrams, 4))
    )
    query_ngrams = np.array(
        [int.from_bytes(context + bytes([symbol]), "little") for symbol in range(256)],
        np.uint64,
    )
    assert (
        10 ** ppm.ContextTrie(counts, pair_counts, 4).log10_probabilities(query_ngrams)
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 6])
def test_scores_match_reference_model_with_many_small_shards(wide_spark, order):
    rng = random.Random(2)
    train_texts = [random_text(rng, 50) for _ in range(20)] + ODD_TEXTS[:7] * 2
    rows = [
        *enumerate(train_texts[:3] + ODD_TEXTS + [random_text(rng, 80, "bb")]),
        (None, "ka"),
        (None, "ka"),
    ]
    sizing = TaskSizing(
        group_bytes=1000, held_keys=50, fan_in=3, served_keys=500, fan_out=2
    )
    model = lm_scoring.train_language_model(
        make_df(wide_spark, DOCUMENTS, enumerate(train_texts)), order, sizing
    )
    df = make_df(
        wide_spark,
        f"{DOCUMENTS}, score string, group string",
        [(*row, "a", "b") for row in rows],
    )
    assert model.counts.table.count() > 8
    assert_scores(
        lm_scoring.score(df, model, sizing), rows, ReferenceModel(train_texts, order)
    )


def test_long_text_is_not_truncated_and_noise_has_higher_bits_per_byte(spark):
    rng = random.Random(3)
    rows = list(
        enumerate(
            [
                random_text(rng, 1000) * 350,
                random_text(rng, 200),
                rng.randbytes(500).hex(),
            ]
        )
    )
    scores_df = lm_scoring.score(
        make_df(spark, DOCUMENTS, rows),
        lm_scoring.train_language_model(make_df(spark, DOCUMENTS, rows[:1])),
    )
    assert_scores(scores_df, rows, ReferenceModel([rows[0][1]], 4))
    bits_per_byte = by_key(scores_df, "doc_id", "bits_per_byte")
    assert bits_per_byte[0] < bits_per_byte[1] < 3 and bits_per_byte[2] > 8


def test_empty_input_trains_uniform_model_and_returns_no_scores(spark):
    df = make_df(spark, DOCUMENTS, [(1, "abc")])
    model = lm_scoring.train_language_model(df.limit(0))
    assert tuples(
        lm_scoring.score(df, model), "n_known", "base_score", "bits_per_byte"
    ) == [pytest.approx((0, 0, 8))]
    assert lm_scoring.score(df.limit(0), model).isEmpty()


def test_scores_sample_documents_with_model_fit_on_training_split(spark, small_dir):
    rows = tuples(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows}
    model = ReferenceModel([text for doc_id, text in rows if not held_out[doc_id]], 4)
    scores_df = queries.language_model_scores(spark, small_dir)
    assert_scores(scores_df, rows, model)
    expected = {(*assignment, model.tokens.total()) for assignment in held_out.items()}
    assert set(tuples(scores_df, "doc_id", "held_out", "train_tokens")) == expected

"""Score documents by how well a byte-level language model trained on a corpus compresses them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.llm import ppm
from tallyworks.llm.arrays import lookup_indices, row_sums, sum_by_key, take_or_zero
from tallyworks.llm.key_counts import (
    Counts,
    KeyCounts,
    KeyFunction,
    TaskSizing,
    summarize_with_key_counts,
    count_keys,
    unpack_counts,
)
from tallyworks.llm.texts import blocks, add_boundary_markers, hash_byte_runs

# Words and n-grams share one count table. A word's key is its hash with this bit set; n-gram keys never set it.
_WORD_KEY_FLAG = np.uint64(1 << 63)

_SCORES_SCHEMA = (
    "n_tokens bigint, n_known bigint, base_score double, n_bytes bigint, score double"
)


def _extract_word_keys(
    lowercase_texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word keys and offsets, appending a reserved end-of-text token per text."""
    data, offsets = add_boundary_markers(lowercase_texts, b"", b" \xff ")
    hashes, word_offsets = hash_byte_runs(
        data, offsets, (data != ord(" ")) & (data - ord("\t") > 4)
    )
    return hashes | _WORD_KEY_FLAG, word_offsets


def _extract_all_keys(batch: pa.RecordBatch, order: int) -> Iterator[np.ndarray]:
    for _, texts in blocks(batch["text"], 2 << 20):
        lowercase_texts = pc.ascii_lower(texts)
        yield _extract_word_keys(lowercase_texts)[0]
        yield from (ngrams for ngrams, _ in ppm.extract_ngrams(lowercase_texts, order))


def _get_shard_key(keys: np.ndarray, order: int) -> np.ndarray:
    return np.where(keys >= _WORD_KEY_FLAG, keys, ppm.get_branch_key(keys, order))


@dataclass(frozen=True)
class _Estimator:
    """Model state needed by every task: token count, vocabulary size and the counts of at most 65,536 byte pairs."""

    order: int
    tokens: int
    vocabulary: int
    pairs: Counts

    def evaluate(self, query_keys: np.ndarray, stored_counts: Counts) -> np.ndarray:
        """Return the count for each word key and the log10 probability for each n-gram key."""
        keys, counts = stored_counts
        values = take_or_zero(counts, lookup_indices(keys, query_keys)).astype(
            np.float64
        )
        trie = ppm.ContextTrie(
            (keys[keys < _WORD_KEY_FLAG], counts[keys < _WORD_KEY_FLAG]),
            self.pairs,
            self.order,
        )
        values[query_keys < _WORD_KEY_FLAG] = trie.log10_probabilities(
            query_keys[query_keys < _WORD_KEY_FLAG]
        )
        return values

    def summarize(
        self, texts: pa.StringArray, lookup_values: KeyFunction
    ) -> dict[str, np.ndarray]:
        lowercase_texts = pc.ascii_lower(texts)
        word_keys, offsets = _extract_word_keys(lowercase_texts)
        counts = lookup_values(word_keys)
        return {
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(counts > 0, offsets, np.int64),
            "base_score": row_sums(
                np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1))),
                offsets,
            ),
            "n_bytes": pc.binary_length(texts).to_numpy().astype(np.int64),
            "score": sum(
                row_sums(lookup_values(ngrams), ngram_offsets)
                for ngrams, ngram_offsets in ppm.extract_ngrams(
                    lowercase_texts, self.order
                )
            ),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A pretrained byte-level language model with a word unigram baseline. Its counts stay on the cluster."""

    counts: KeyCounts
    estimator: _Estimator

    @property
    def train_tokens(self) -> int:
        return self.estimator.tokens


def train_language_model(
    documents: DataFrame, order: int = 4, sizing: TaskSizing = TaskSizing()
) -> LanguageModel:
    """Train a model on ``text`` by counting all words and byte n-grams with ``order`` context bytes, without pruning.

    ASCII letters are lowercased. Null text is treated as empty, and duplicate rows are all counted. Empty input gives a
    model with a uniform distribution over bytes.
    """
    if not 2 <= order <= 6:
        raise ValueError("The order must lie between 2 and 6")
    extract_keys = partial(_extract_all_keys, order=order)
    get_shard_key = partial(_get_shard_key, order=order)
    counts = count_keys(documents.select("text"), extract_keys, get_shard_key, sizing)

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each shard's totals per byte pair, grouping all words under the sentinel key -1."""
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            keys, shard_counts = unpack_counts(shard)
            group_keys = np.where(
                keys >= _WORD_KEY_FLAG,
                -1,
                ppm.get_last_byte_pair(keys, order).view(np.int64),
            )
            (pairs, totals), (_, distinct_counts) = sum_by_key(
                group_keys, shard_counts
            ), sum_by_key(group_keys, np.ones(len(keys)))
            yield pa.record_batch(
                {"pair": pairs, "total": totals, "keys": distinct_counts}
            )

    shard_totals = counts.table.mapInArrow(
        aggregate_shards, "pair bigint, total bigint, keys bigint"
    )
    totals = {
        pair: sums
        for pair, *sums in shard_totals.groupBy("pair").sum("total", "keys").collect()
    }
    token_count, vocabulary_size = totals.pop(-1, (0, 0))
    pair_counts = np.array(list(totals), np.uint64), np.array(
        [total for total, _ in totals.values()], np.int64
    )
    return LanguageModel(
        counts, _Estimator(order, token_count, vocabulary_size, pair_counts)
    )


def score(
    documents: DataFrame, model: LanguageModel, sizing: TaskSizing = TaskSizing()
) -> DataFrame:
    """Score the full text of each row in ``documents`` (``doc_id``, ``text``), returning one row per input row.

    ``score`` is the log10 probability of the text's ``n_bytes`` bytes and end-of-text marker under prediction by
    partial matching (PPM). ``bits_per_byte`` is the code length per symbol: low for text similar to the training
    corpus, high for noise.

    ``n_tokens`` counts the words plus one end-of-text token, and ``n_known`` counts those seen in training.
    ``base_score`` sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over all tokens, where ``c`` is the token's training
    count, ``N`` the number of training tokens and ``V`` the vocabulary size. Words are identified by 63-bit hashes.

    Null text is treated as empty and still has an end-of-text token. Duplicate rows and rows with a null ID are scored
    normally. Other columns are ignored, and empty input gives empty output.
    """
    estimator = model.estimator
    extract_keys = partial(_extract_all_keys, order=estimator.order)
    scores = summarize_with_key_counts(
        documents,
        model.counts,
        extract_keys,
        estimator.evaluate,
        estimator.summarize,
        _SCORES_SCHEMA,
        sizing,
    )
    return scores.withColumn(
        "bits_per_byte", -col("score") * math.log2(10) / (col("n_bytes") + 1)
    )

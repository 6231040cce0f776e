"""Count BPE tokens without generating token ids, for token budgets, dataset mixing and length filters."""

import os
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, zeroifnull

from tallyworks.llm.arrays import row_sums
from tallyworks.llm.merge_rules import MergeRanks, read_merge_rules
from tallyworks.llm.texts import share, make_text_udf
from tallyworks.llm.word_cache import BLOCK_BYTES

MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64


def count_merges(word: str, ranks: MergeRanks) -> int:
    """Return the number of BPE merges applied to a word, in ``O(n log n)`` time.

    Symbols are stored in a doubly linked list, and adjacent pairs in a min-heap ordered by rank, then position. Merges
    leave stale heap entries, which are skipped when popped because their rank no longer matches the current pair.
    """
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is the sentinel for both ends of the list. None also marks symbols removed by a merge.
    symbols: list[str | None] = [*word, None]
    prev_links = list(range(-1, len(word)))
    next_links = list(range(1, len(word) + 1))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        num_merges += 1
        if (rank := ranks.get((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := ranks.get((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class TokenCounter:
    """Counts tokens in batches of texts, running BPE once per distinct word and keeping a bounded cache of counts."""

    def __init__(
        self, path: str | os.PathLike[str], cached_words: int = MAX_CACHED_WORDS
    ):
        self._rules = read_merge_rules(path)
        self._cached_words = cached_words
        self._known: dict[str, int] = {}

    def _count_new(self, words: list[str]) -> list[int]:
        split_runs = self._rules.runs
        ranks = self._rules.ranks
        counts = [
            sum([len(run) - count_merges(run, ranks) for run in split_runs(word)])
            for word in words
        ]
        if len(self._known) > self._cached_words:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._cached_words // 2))
        self._known.update(
            entry
            for entry in zip(words, counts)
            if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        return counts

    def count(self, texts: pa.StringArray) -> pa.Int64Array:
        words, offsets = self._rules.cut(texts)
        encoded = words.dictionary_encode()
        counts = np.fromiter(
            map(self._known.get, encoded.dictionary.to_numpy(False), repeat(-1)),
            np.int64,
        )
        cache_misses = np.flatnonzero(counts < 0)
        counts[cache_misses] = self._count_new(
            encoded.dictionary.take(cache_misses).to_numpy(False).tolist()
        )
        return pa.array(row_sums(counts[encoded.indices.to_numpy()], offsets, np.int64))


def count_tokens(
    spark: SparkSession, text: Column | str, tokenizer_path: str | os.PathLike[str]
) -> Column:
    """Return a column of token counts that match the tokenizer's native library, without adding special tokens.

    See ``merge_rules`` for supported formats. Only the vocabulary is broadcast, and no shuffle is required.
    """
    broadcast_counter = share(spark, TokenCounter(tokenizer_path))
    return make_text_udf(
        lambda texts: broadcast_counter.value.count(texts), "bigint", BLOCK_BYTES
    )(text)


def with_token_counts(
    documents_df: DataFrame, tokenizer_path: str | os.PathLike[str], limit: int
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) columns computed from ``text``.

    Null text is treated as empty and has no tokens. Long texts are not truncated. Rows are counted independently, so
    duplicates get equal counts and empty input gives empty output. Existing columns with these three names are
    overwritten; other columns are preserved.
    """
    count_columns = {
        "n_bytes": zeroifnull(octet_length("text")).cast("bigint"),
        "n_tokens": count_tokens(documents_df.sparkSession, "text", tokenizer_path),
    }
    return documents_df.withColumns(count_columns).withColumn(
        "over_limit", col("n_tokens") > limit
    )

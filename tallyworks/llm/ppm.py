"""Prediction by partial matching over bytes (Cleary and Witten, 1984), with escape method D (Howard, 1993).

An n-gram is a byte and its preceding context, packed into one integer with the oldest byte least significant. Shifting
it right by one byte gives the same symbol in the next shorter context, which is the suffix link of the context trie.
The byte 0xFF, which never occurs in UTF-8, pads the context before a text and serves as the end-of-text symbol.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyworks.llm.arrays import (
    sliding_uint64,
    factorize,
    lookup_indices,
    concat_ranges,
    sum_by_key,
    take_or_zero,
)
from tallyworks.llm.texts import add_boundary_markers

SYMBOLS = 256

_NGRAMS_PER_BATCH = 1 << 21


def _low_bytes_mask(num_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * num_bytes) - 1)


def extract_ngrams(
    texts: pa.StringArray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of n-grams, one per byte and end-of-text symbol, with each text's offsets in the batch."""
    data, offsets = add_boundary_markers(texts, b"\xff" * order, b"\xff")
    windows = sliding_uint64(data)
    is_ngram = np.ones(len(data), bool)
    is_ngram[concat_ranges(offsets[1:] - order, np.full(len(texts), order))] = False
    offsets = offsets - order * np.arange(len(offsets))
    for start in range(0, len(data), _NGRAMS_PER_BATCH):
        span = slice(start, start + _NGRAMS_PER_BATCH)
        ngrams = (windows[span] & _low_bytes_mask(order + 1))[is_ngram[span]]
        yield ngrams, offsets.clip(0, len(ngrams))
        offsets = offsets - len(ngrams)


def get_branch_key(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return the two bytes before the symbol, which identify the trie branch holding all of its longer contexts."""
    return ngrams >> 8 * (order - 2) & 0xFFFF


def get_last_byte_pair(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams >> 8 * (order - 1)


class ContextTrie:
    """Complete branches of the context trie, built level by level from their highest-order n-gram counts.

    The two levels above the branches come from ``pairs``, the counts of all byte pairs in the training texts.
    """

    def __init__(
        self,
        ngram_counts: tuple[np.ndarray, np.ndarray],
        pairs: tuple[np.ndarray, np.ndarray],
        order: int,
    ):
        self._levels = {order: ngram_counts}
        for depth in reversed(range(order)):
            ngrams, counts = self._levels[depth + 1]
            self._levels[depth] = (
                pairs if depth == 1 else sum_by_key(ngrams >> 8, counts)
            )

    def log10_probabilities(self, queries: np.ndarray) -> np.ndarray:
        """Score each n-gram's symbol in its longest known context, escaping to shorter ones until it is found.

        Exclusion applies: an escape rules out that context's symbols, so they aren't counted in shorter contexts.
        """
        log_probs = np.zeros(len(queries))
        pending = np.arange(len(queries))
        excluded_count = np.zeros(len(queries))
        excluded_symbols = np.zeros(len(queries))
        for depth, (ngrams, counts) in self._levels.items():
            contexts, parents = factorize(ngrams & _low_bytes_mask(depth))
            nodes = lookup_indices(contexts, queries & _low_bytes_mask(depth))
            num_symbols = take_or_zero(np.bincount(parents), nodes)
            total = take_or_zero(np.bincount(parents, counts), nodes) - excluded_count
            count = take_or_zero(counts, lookup_indices(ngrams, queries))

            # Discount each symbol by 0.5 and assign that mass to the escape. An empty context escapes with probability 1.
            mass = np.where(
                count > 0, count - 0.5, (num_symbols - excluded_symbols) / 2
            )
            log_probs[pending] += np.log10(
                np.divide(mass, total, out=np.ones(len(mass)), where=total > 0)
            )

            escaped = count == 0
            pending = pending[escaped]
            queries = queries[escaped] >> 8
            excluded_symbols = num_symbols[escaped]
            if depth:
                suffixes, suffix_counts = self._levels[depth - 1]
                suffix_totals = np.bincount(
                    parents, suffix_counts[lookup_indices(suffixes, ngrams >> 8)]
                )
                excluded_count = take_or_zero(suffix_totals, nodes[escaped])
        log_probs[pending] -= np.log10(SYMBOLS - excluded_symbols)
        return log_probs

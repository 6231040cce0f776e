"""Adapter for encoding blocks of texts with any tokenizer from the Hugging Face ``tokenizers`` library."""

import os
from itertools import batched
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tallyworks.llm.arrays import lengths_to_offsets
from tallyworks.llm.word_cache import ID_LIST_TYPE, WordCache

# Encoding words in batches is much cheaper than one tokenizer call per word.
_WORDS_PER_BATCH = 256


class LibraryEncoder:
    """Encodes full texts without special tokens, truncation or padding.

    Set ``by_word`` for a tokenizer that discards whitespace and splits full stops and commas from the preceding word.
    Each distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, path: str | os.PathLike[str], by_word: bool = False):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(os.fspath(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if by_word and self._ids(" a, \n b2.") != [
            token_id for word in "a , b2 .".split() for token_id in self._ids(word)
        ]:
            raise ValueError(
                f"The tokenizer in {path} doesn't split at white space and punctuation"
            )
        self._cache = WordCache(self._encode_words, bare=True) if by_word else None

        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.largest_id = max(vocab.values())
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._marks_ends = bool(suffix)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_together(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode a batch of words and return the token IDs for each word.

        Splits on end-of-word markers if each word has exactly one, and otherwise falls back to the slower offsets.
        """
        if self._marks_ends and all(map(str.isalpha, words)):
            token_ids = np.array(self._ids(" ".join(words)), np.int32)
            if len(word_ends := np.flatnonzero(self._ends_word[token_ids])) == len(
                words
            ):
                return pa.ListArray.from_arrays(np.append(0, word_ends + 1), token_ids)
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
        )
        list_offsets = np.searchsorted(
            token_starts, lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        )
        return pa.ListArray.from_arrays(list_offsets, np.array(encoding.ids, np.int32))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        order = np.argsort(np.fromiter(map(str.isalpha, words), bool), kind="stable")
        chunks = map(
            self._encode_together,
            batched(map(words.__getitem__, order.tolist()), _WORDS_PER_BATCH),
        )
        return (
            pa.chunked_array(chunks, ID_LIST_TYPE)
            .combine_chunks()
            .take(np.argsort(order, kind="stable"))
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return (
            self._cache.encode(texts)
            if self._cache
            else pa.array(map(self._ids, texts.to_pylist()), ID_LIST_TYPE)
        )

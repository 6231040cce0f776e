"""Load byte-pair encoding (BPE) merge rules from three tokenizer file formats behind a common interface.

``cut`` splits texts into words whose tokens can be counted independently. ``runs`` splits a word into sequences of
initial symbols, one character per symbol; merges never cross a run boundary. ``ranks`` maps adjacent pairs to their
merge rank. Text that is already a single token is represented by a one-symbol run.
"""

import base64
import os
import re
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa

from tallyworks.llm.arrays import pack, unpack
from tallyworks.llm.vocabularies import (
    make_byte_level_pre_tokenizer,
    parse_merge_pairs,
    read_byte_level_config,
)
from tallyworks.llm.word_cache import split_into_words

MergeRanks = dict[tuple[str, str], float]

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, other characters and whitespace.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPACE_MARK = "▁"
_SINGLE_TOKEN_PLACEHOLDER = "."


class MergeRules(Protocol):
    ranks: MergeRanks

    def cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]: ...

    def runs(self, word: str) -> Iterator[str]: ...


def _derive_merge_ranks(token_ranks: Mapping[str, float]) -> MergeRanks:
    """Derive merge ranks from token ranks: two tokens that concatenate to a third merge at that token's rank."""
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in token_ranks.items()
        for i in range(1, len(token))
    )
    return {
        (left, right): rank
        for left, right, rank in splits
        if left in token_ranks and right in token_ranks
    }


class _WhitespacePreTokenizer:
    def cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        return split_into_words(texts, bare=False)


class HuggingFaceMergeRules(_WhitespacePreTokenizer):
    """Merge rules from a byte-level ``tokenizers`` ``.json`` file. A special token in a text counts as one token."""

    def __init__(self, path: Path):
        config = read_byte_level_config(path)
        self.ranks: MergeRanks = {
            pair: rank for rank, pair in enumerate(parse_merge_pairs(config["model"]))
        }
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._split = make_byte_level_pre_tokenizer()

    def runs(self, word: str) -> Iterator[str]:
        for index, segment in enumerate(self._added.split(word)):
            if index:
                yield _SINGLE_TOKEN_PLACEHOLDER
            for symbols, _ in self._split(segment):
                yield symbols


class TiktokenMergeRules(_WhitespacePreTokenizer):
    """Merge rules from a ``.tiktoken`` file.

    The format stores neither special tokens nor a split pattern, so the standard byte-level pattern is assumed.
    """

    def __init__(self, path: Path):
        import regex

        entries = map(bytes.split, filter(None, path.read_bytes().splitlines()))
        self._tokens = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        }
        self._words = regex.compile(_BYTE_LEVEL_SPLIT_PATTERN)
        self.ranks = _derive_merge_ranks(self._tokens)

    def runs(self, word: str) -> Iterator[str]:
        for segment in self._words.findall(word):
            symbols = segment.encode().decode("latin-1")
            yield _SINGLE_TOKEN_PLACEHOLDER if symbols in self._tokens else symbols


class SentencePieceMergeRules:
    """Merge rules from a ``sentencepiece`` BPE ``.model`` file with byte fallback.

    The library is used to normalize texts, but not to tokenize them.
    """

    def __init__(self, path: Path):
        from sentencepiece import SentencePieceProcessor

        model = self._model = SentencePieceProcessor(model_file=str(path))
        reserved_checks = (model.is_byte, model.is_control, model.is_unknown)
        piece_ids = range(model.get_piece_size())
        piece_ranks = {
            model.id_to_piece(i): -model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in reserved_checks)
        }
        self._alphabet = {piece for piece in piece_ranks if len(piece) == 1}
        # BPE piece scores are 0, -1 and so on. Unigram scores are fractional, and user-defined pieces all score 0.
        if (
            not any(map(model.is_byte, piece_ids))
            or not all(rank.is_integer() for rank in piece_ranks.values())
            or list(piece_ranks.values()).count(0) > 1
            or not self._alphabet.issuperset("".join(piece_ranks))
            or any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in piece_ranks)
        ):
            raise ValueError(
                "Only BPE with byte fallback is supported, without user-defined or multi-word pieces"
            )
        self.ranks = _derive_merge_ranks(piece_ranks)

    def cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts before each run of spaces. Other whitespace stays within the word, as in the piece ``;\\r``."""
        normalized = pa.array(
            [self._model.normalize(text) for text in texts.to_pylist()], pa.string()
        )
        (data, text_offsets), (first, second, third) = (
            unpack(normalized, np.uint8),
            _SPACE_MARK.encode(),
        )
        space_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        word_offsets = np.union1d(
            space_offsets[np.diff(space_offsets, prepend=-4) > 3], text_offsets
        )
        return pack(data, word_offsets).view(pa.string()), np.searchsorted(
            word_offsets, text_offsets
        )

    def runs(self, word: str) -> Iterator[str]:
        """Apply byte fallback: an out-of-vocabulary character becomes one symbol per byte and is never merged."""
        yield "".join(
            char if char in self._alphabet else char * len(char.encode())
            for char in word
        )


_FORMATS = {
    ".json": HuggingFaceMergeRules,
    ".tiktoken": TiktokenMergeRules,
    ".model": SentencePieceMergeRules,
}


def read_merge_rules(path: str | os.PathLike[str]) -> MergeRules:
    """Read merge rules from a tokenizer file, inferring the format from its extension."""
    if (file := Path(path)).suffix not in _FORMATS:
        raise ValueError(
            f"A tokenizer file must end in one of {list(_FORMATS)}: {file}"
        )
    return _FORMATS[file.suffix](file)

"""Column functions for encoding and decoding text with byte-level BPE."""

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyworks.llm.arrays import lengths_to_offsets, pack, batch_slices, unpack
from tallyworks.llm.bpe_automaton import TokenAutomaton
from tallyworks.llm.texts import decode_utf8, share, make_text_udf
from tallyworks.llm.vocabularies import (
    make_byte_level_pre_tokenizer,
    parse_merge_pairs,
    read_byte_level_config,
)
from tallyworks.llm.word_cache import BLOCK_BYTES, ID_LIST_TYPE, WordCache

_DECODE_BATCH_SIZE = 1 << 17

# Byte-level vocabularies map these printable bytes to themselves, and all others to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}


class _Encoder:
    """Splits out added tokens, pre-tokenizes the remaining text, and encodes each word with the automaton."""

    def __init__(self, model: dict, added_tokens: dict[str, int]):
        self._automaton = TokenAutomaton(model["vocab"], parse_merge_pairs(model))
        self._added = added_tokens
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )

    def encode_all(self, segments: list[str]) -> pa.ListArray:
        pre_tokenize = make_byte_level_pre_tokenizer()
        encode = self._automaton.encode
        ids, offsets = [], [0]
        for segment in segments:
            for part in self._around_added.split(segment):
                if part in self._added:
                    ids.append(self._added[part])
                else:
                    for word, _ in pre_tokenize(part):
                        ids += encode(word)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, ID_LIST_TYPE.value_type))


def _decode_ids(id_lists: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.StringArray:
    """Decode lists of token ids to text. Null and out-of-range ids map to the empty last entry of ``token_bytes``."""
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = []
    for batch in batch_slices(lengths, _DECODE_BATCH_SIZE):
        ids = id_lists[batch].flatten().fill_null(-1).to_numpy()
        data, offsets = unpack(
            token_bytes.take(
                np.where(
                    (ids >= 0) & (ids < len(token_bytes)), ids, len(token_bytes) - 1
                )
            ),
            np.uint8,
        )
        texts.append(
            decode_utf8(pack(data, offsets[lengths_to_offsets(lengths[batch])]))
        )
    return pa.chunked_array(texts, pa.string()).combine_chunks()


class BytePairCodec:
    """A byte-level BPE tokenizer that loads a ``tokenizers`` JSON file and produces the same ids as that library.

    The merges are compiled once and broadcast; their size depends on the vocabulary, not the corpus. Each text is
    encoded independently and in full, so duplicate rows get identical results, empty input gives empty output and no
    shuffle is needed.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]):
        config = read_byte_level_config(path)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        base_vocab = {
            token: token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        token_bytes = {
            token_id: bytes(map(_CHAR_TO_BYTE.__getitem__, token))
            for token, token_id in base_vocab.items()
        }
        token_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        self._encoder = share(
            spark, WordCache(_Encoder(config["model"], added_tokens).encode_all)
        )
        self._labels = share(
            spark,
            pa.array(
                [
                    token_bytes.get(token_id, b"")
                    for token_id in range(max(token_bytes) + 2)
                ]
            ),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text gives no ids. Special tokens are recognised but never added."""
        encoder = self._encoder
        return make_text_udf(
            lambda texts: encoder.value.encode(texts), "array<int>", BLOCK_BYTES
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        A null list decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8, such as when the ids
        end in the middle of a character, becomes the replacement character.
        """
        token_bytes = self._labels

        @arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return _decode_ids(id_lists, token_bytes.value)

        return decode_batch(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
        encoder, token_bytes = self._encoder, self._labels

        def encode_and_decode(texts: pa.StringArray) -> pa.Array:
            ids = encoder.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, _decode_ids(ids, token_bytes.value)], ["ids", "decoded"]
            )

        return make_text_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>", BLOCK_BYTES
        )(text)

"""Word-level tokenization cache, so that a task encodes each distinct word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import pack, unpack

CACHE_BYTES = 64 << 20
_MAX_PARTS = 1000

# Large text blocks amortize the cost of scanning the cache.
BLOCK_BYTES = 4 << 20

ID_LIST_TYPE = pa.list_(pa.int32())


def split_into_words(
    texts: pa.StringArray, bare: bool
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts wherever ASCII whitespace follows a non-whitespace character.

    Tokenizers that split on whitespace, or attach it to the next word, never emit a token across such a boundary.
    With ``bare``, also strip leading whitespace and split before a period or comma that follows a lowercase letter.
    """
    data, text_offsets = unpack(texts, np.uint8)
    is_space = (data == ord(" ")) | (data - ord("\t") <= 4)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    # Non-ASCII whitespace has the UTF-8 lead byte C2, or E1 to E3. Skipping a split is always safe.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - 0xE1 > 2
    if bare:
        # Lowercase Latin-1 letters are encoded as C3 followed by 9F or above, excluding the division sign.
        is_lowercase = data - ord("a") < 26
        is_lowercase[1:] |= (
            (data[:-1] == 0xC3) & (data[1:] >= 0x9F) & (data[1:] != 0xB7)
        )
        is_boundary[1:-1] |= is_lowercase[:-1] & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pack(data, word_offsets).view(pa.string())
    return pc.ascii_ltrim_whitespace(words) if bare else words, np.searchsorted(
        word_offsets, text_offsets
    )


class WordCache:
    """Cache of token ids by word. Above ``max_bytes`` it evicts the newer half, as common words are cached early."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        max_bytes: int = CACHE_BYTES,
        bare: bool = False,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._bare = bare
        self._parts = [
            pa.record_batch(
                {"word": pa.array([], pa.string()), "ids": pa.array([], ID_LIST_TYPE)}
            )
        ]

    def _ids_of(self, distinct_words: pa.StringArray) -> pa.ListArray:
        cached = pa.Table.from_batches(self._parts)
        match_indices = pc.index_in(cached["word"], value_set=distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = self._encode_words(new_words.to_pylist())

        if cached.nbytes > self._max_bytes or len(self._parts) > _MAX_PARTS:
            del self._parts[len(self._parts) // 2 + 1 :]
        self._parts.append(pa.record_batch({"word": new_words, "ids": new_ids}))

        positions = np.empty(len(distinct_words), np.int64)
        positions[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(distinct_words)
        )
        return pa.concat_arrays(
            [*cached["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        ).take(positions)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        words, offsets = split_into_words(texts, self._bare)
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )

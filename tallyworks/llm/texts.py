"""Text utilities for Spark tasks: splitting Arrow batches into blocks, tokenizing text and broadcasting models."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length, zeroifnull

from tallyworks.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    hash_integers,
    concat_ranges,
    batch_slices,
    unpack,
)

T = TypeVar("T")

BLOCK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
ROW_BYTES = 128

# Non-ASCII punctuation, symbols and whitespace; and kana and CJK ideographs, which are written without spaces.
_NON_ASCII_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{FEFF}-\x{FF0F}\x{FF1A}-\x{FF20}]"
_CJK_PATTERN = r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def measure_corpus(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the total size of ``text`` in bytes, including per-row overhead."""
    num_rows, text_bytes = df.agg(
        F.count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    return num_rows, text_bytes + num_rows * ROW_BYTES


def decode_utf8(values: pa.Array) -> pa.StringArray:
    """Decode binary or string values as UTF-8, substituting the replacement character for invalid sequences."""
    raw = values.cast(pa.binary())
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value and value.decode(errors="replace") for value in raw.to_pylist()],
            pa.string(),
        )


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield consecutive blocks of whole texts, each with its row slice. Nulls become empty strings."""
    texts = texts.cast(pa.string()) if pa.types.is_null(texts.type) else texts
    for row_slice in batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, block_bytes
    ):
        yield row_slice, decode_utf8(texts[row_slice]).fill_null("")
    release_memory()


def make_text_udf(
    block_fn: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that returns one value per text by applying ``block_fn`` to one block at a time."""

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in blocks(batch, block_bytes):
                yield block_fn(texts)

    # The UDF is deterministic, but without this flag Spark evaluates it twice when a query also filters on its result.
    return arrow_udf(map_blocks, return_type).asNondeterministic()


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size along with its classes. Each Python worker loads it once and caches it."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def add_boundary_markers(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix``, and return the concatenated bytes with per-text offsets."""
    parts = [pa.scalar(prefix), texts.cast(pa.binary()), pa.scalar(suffix)]
    return unpack(pc.binary_join_element_wise(*parts, pa.scalar(b"")), np.uint8)


def normalize_texts(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase texts, replace non-ASCII punctuation with spaces, and surround CJK characters with spaces."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    data, _ = unpack(texts, np.uint8)
    if ((data == 0xC2) | (data >= 0xE2)).any():
        texts = pc.replace_substring_regex(
            pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " "),
            _CJK_PATTERN,
            r" \0 ",
        )
    return texts


def hash_byte_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each run of bytes where ``mask`` is true, with per-text offsets into the hashes.

    ``mask`` must be false for the last byte of every text.
    """
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    chunks = sliding_uint64(data)
    hashes = hash_integers(
        chunks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_runs = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_runs] - 1) // 8
    tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_sizes = np.minimum(
        np.repeat(lengths[long_runs], tail_counts) - tail_offsets, 8
    )
    tail_hashes = hash_integers(
        chunks[np.repeat(starts[long_runs], tail_counts) + tail_offsets]
        & _PREFIX_BYTE_MASKS[tail_sizes]
    ) + tail_offsets.view(np.uint64)
    hashes[long_runs] += np.add.reduceat(
        hash_integers(tail_hashes), lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_words(lowercased: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets for lowercase texts. Words are runs of a-z, 0-9 and non-ASCII bytes."""
    data, offsets = add_boundary_markers(lowercased, b"", b" ")
    return hash_byte_runs(
        data, offsets, (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    )

"""Helpers for the flat arrays that tasks work on.

Rows of different lengths are held as one array of values and their *bounds*: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``. Between tasks they travel as binary columns, which the JVM never looks into.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import DTypeLike

# The constants of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def hash_integers(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble integers into 64-bit hashes. Different values never share a hash under one seed."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * _STEP % 2**64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(_FIRST_FACTOR)
    mixed ^= mixed >> 27
    mixed *= np.uint64(_SECOND_FACTOR)
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position of a byte array, the eight bytes that start there as one little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: DTypeLike = np.float64
) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut rows into consecutive slices whose sizes add up to at most ``budget``. A larger row is a slice by itself."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and the bounds of each run of equal neighbours."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))[
        : len(values)
    ]
    return values[starts], np.append(starts, len(values))


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order of first appearance, and each key's place among them."""
    coded = pa.array(keys).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, places = factorize(keys)
    return distinct, np.bincount(places, counts, len(distinct)).astype(np.int64)


def lookup_indices(distinct: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key stands among distinct keys, or -1."""
    return pd.Index(distinct).get_indexer(wanted)


def take_or_zero(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The values at some places, with 0 for the place -1."""
    return np.append(values, values.dtype.type(0))[places]


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Rows of numbers as a binary column."""
    offsets = pa.array(np.asarray(bounds) * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds in a binary or string column, without copying them."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = packed.buffers()
    offset_type = (
        np.int64 if packed.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    bounds = np.frombuffer(offsets, offset_type, packed.offset + len(packed) + 1)[
        packed.offset :
    ].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_by_label(
    labels: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[pa.BinaryArray]]:
    """The distinct labels, which aren't negative, and for each column one binary value per label."""
    # The narrowest type lets numpy use its radix sort.
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    distinct, bounds = runs(labels[order])
    return distinct.astype(np.int64), [
        pack(values[order], bounds) for values in columns
    ]

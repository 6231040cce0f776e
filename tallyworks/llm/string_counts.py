"""Exact counts for high-cardinality string keys, most of which fall below the minimum count.

Keys are serialized into compressed packs, so a shuffle moves a few large values rather than one row per key.
See ``routing``.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyworks.llm.arrays import lengths_to_offsets, pack, runs, unpack
from tallyworks.llm.routing import FAN_OUT, Network, group_round_robin
from tallyworks.llm.texts import add_boundary_markers, release_memory, hash_byte_runs

_PACK_DDL = "task int, pack binary"
_PACK_HEADER_FORMAT = "<II"
_MAX_BUFFERED_KEYS = 1 << 20


def _serialize_counts(counts: pa.Table, row_offsets: np.ndarray) -> Iterator[bytes]:
    """Yield one compressed pack per row range. Lengths and counts are split into byte planes so zeros compress well."""
    data, key_offsets = unpack(counts["key"], np.uint8)
    planes = (
        np.stack([np.diff(key_offsets), counts["count"].to_numpy()], axis=1)
        .astype("<i8")
        .view(np.uint8)
        .T
    )
    for start, stop in pairwise(row_offsets):
        payload = (
            planes[:, start:stop].tobytes()
            + data[key_offsets[start] : key_offsets[stop]].tobytes()
        )
        yield struct.pack(
            _PACK_HEADER_FORMAT, stop - start, len(payload)
        ) + pa.compress(payload, "zstd", asbytes=True)


def _deserialize_counts(packs: list[bytes]) -> pa.Table:
    planes, data, codec = [], [], pa.Codec("zstd")
    for packed in packs:
        num_rows, size = struct.unpack_from(_PACK_HEADER_FORMAT, packed)
        payload = np.frombuffer(
            codec.decompress(packed[struct.calcsize(_PACK_HEADER_FORMAT) :], size),
            np.uint8,
        )
        planes.append(payload[: 16 * num_rows].reshape(16, num_rows).T)
        data.append(payload[16 * num_rows :])
    lengths, counts = np.ascontiguousarray(np.concatenate(planes)).view("<i8").T
    return pa.table(
        {
            "key": pack(np.concatenate(data), lengths_to_offsets(lengths)).view(
                pa.string()
            ),
            "count": counts,
        }
    )


def _partition_into_packs(
    counts: pa.Table, network: Network, hop: int, sender: int
) -> pa.RecordBatch:
    data, key_offsets = add_boundary_markers(counts["key"].combine_chunks(), b"<", b">")
    mask = np.ones(len(data), bool)
    mask[key_offsets[1:] - 1] = False
    targets = network.targets(hash_byte_runs(data, key_offsets, mask)[0], hop, sender)
    sort_order = np.argsort(
        targets.astype(np.min_scalar_type(network.tasks)), kind="stable"
    )
    tasks, row_offsets = runs(targets[sort_order])
    return pa.record_batch(
        {
            "task": tasks,
            "pack": list(_serialize_counts(counts.take(sort_order), row_offsets)),
        }
    )


def _added(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"key": sums["key"], "count": sums["count_sum"]})


def _merge_packed_counts(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Sum the counts in all packs by key, aggregating incrementally so memory scales with the distinct keys."""
    buffered = []
    num_rows = 0
    threshold = _MAX_BUFFERED_KEYS
    for batch in batches:
        buffered.append(_deserialize_counts(batch["pack"].to_pylist()))
        num_rows += len(buffered[-1])
        if num_rows > threshold:
            buffered = [_added(buffered)]
            num_rows = len(buffered[0])
            threshold = max(threshold, 3 * len(buffered[0]))
    return _added(buffered)


def find_frequent_keys(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterable[pa.Table]],
    min_count: int,
    buckets: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Sum the partial counts from ``count_fn`` and return each ``key`` whose ``count`` is at least ``min_count``.

    Keys are partitioned into at least ``buckets`` buckets, and a task holds one bucket's distinct keys in memory. Keys
    are compared as strings, never by hash.
    """
    network = Network.reaching(buckets, fan_out)

    def emit_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId()
        yield from (
            _partition_into_packs(counts, network, 0, sender)
            for batch in batches
            for counts in count_fn(batch)
            if len(counts)
        )

    def make_combiner(hop: int) -> Callable:
        def aggregate_and_forward(
            group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield _partition_into_packs(
                _merge_packed_counts(batches), network, hop, group_key[0].as_py()
            )

        return aggregate_and_forward

    def aggregate_and_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _merge_packed_counts(batches).filter(
            pc.field("count") >= min_count
        ).to_batches()
        release_memory()

    packs = df.mapInArrow(emit_packs, _PACK_DDL)
    stages = [(make_combiner(hop), _PACK_DDL) for hop in range(1, network.hops)] + [
        (aggregate_and_filter, "key string, count bigint")
    ]
    for stage_fn, schema in stages:
        packs = group_round_robin(packs, "task", network.tasks).applyInArrow(
            stage_fn, schema
        )
    return packs

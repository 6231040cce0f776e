"""Exact, sharded counts of 64-bit keys over a corpus, with distributed lookups for each document.

The counts grow with the corpus, so they are never collected or broadcast. Tasks pre-aggregate keys before the shuffle
and deduplicate their lookup requests, so a hot key costs no more than any other.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tallyworks.llm.arrays import (
    hash_integers,
    factorize,
    pack,
    pack_by_label,
    sum_by_key,
    unpack,
)
from tallyworks.llm.routing import FAN_OUT, group_round_robin
from tallyworks.llm.texts import blocks, measure_corpus
from tallyworks.operators.joins import get_shuffle_partitions
from tallyworks.sources.scratch import materialize

Counts = tuple[np.ndarray, np.ndarray]
KeyFunction = Callable[[np.ndarray], np.ndarray]

_LOOKUP_REQUEST_SCHEMA = "desk bigint, asker int, keys binary"
_LOOKUP_RESPONSE_SCHEMA = "asker int, keys binary, values binary"


@dataclass(frozen=True)
class TaskSizing:
    """Per-task workload limits. These settings do not affect results.

    There is one shard and one document group per ``group_bytes`` of text. A task buffers about ``held_keys`` distinct
    keys before flushing, merges the counts of ``fan_in`` groups, or serves lookups from ``served_keys`` counts. A task
    that would query more than ``fan_out`` shards instead queries ``fan_out`` relays, each with the same fan-out.
    """

    group_bytes: int = 16 << 20
    held_keys: int = 1_000_000
    fan_in: int = 256
    served_keys: int = 250_000
    fan_out: int = FAN_OUT


def _added(partials: list[Counts]) -> Counts:
    return sum_by_key(*map(np.concatenate, zip(*partials)))


def _totals(
    partials: Iterable[Counts], buffer_size: int, release: bool
) -> Iterator[Counts]:
    """Merge partial counts incrementally. With ``release``, flush when a merge leaves over ``buffer_size`` keys."""
    buffer: list[Counts] = []
    num_buffered, merge_threshold = 0, 2 * buffer_size
    for partial in partials:
        buffer.append(partial)
        num_buffered += len(partial[0])
        if num_buffered > merge_threshold:
            buffer = [_added(buffer)]
            num_buffered = len(buffer[0][0])
            if release and num_buffered > buffer_size:
                yield buffer.pop()
                num_buffered = 0
            merge_threshold = 2 * max(num_buffered, buffer_size)
    if buffer:
        yield _added(buffer)


def _count_occurrences(
    occurrences: Iterable[np.ndarray], buffer_size: int
) -> Iterator[Counts]:
    partials = (pc.value_counts(pa.array(keys)).flatten() for keys in occurrences)
    return _totals(
        ((keys.to_numpy(), counts.to_numpy()) for keys, counts in partials),
        buffer_size,
        release=True,
    )


def _next_power_of_two(minimum: float) -> int:
    return 1 << (max(math.ceil(minimum), 1) - 1).bit_length()


def unpack_counts(shards: pa.Table | pa.RecordBatch) -> Counts:
    return unpack(shards["keys"], np.uint64)[0], unpack(shards["counts"], np.int64)[0]


@dataclass(frozen=True)
class KeyCounts:
    """A materialized table with one row per ``shard``, containing its packed ``keys`` and ``counts``.

    Keys with the same ``family`` are co-located in one shard, and the number of shards is a power of two. A shard's
    ``demand`` estimates how many of its keys occur in a single document group.
    """

    table: DataFrame
    shards: int
    family: KeyFunction


def count_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shard_key: KeyFunction,
    sizing: TaskSizing = TaskSizing(),
) -> KeyCounts:
    """Count the keys that ``extract_keys`` yields across all batches of ``df``, which must have a ``text`` column."""
    num_groups = max(math.ceil(measure_corpus(df)[1] / sizing.group_bytes), 1)
    num_shards = _next_power_of_two(max(num_groups, get_shuffle_partitions(df)))
    fan_out = _next_power_of_two(sizing.fan_in)
    schema = "shard bigint, origin bigint, keys binary, counts binary"

    def partition_counts(
        partial: Counts, num_parts: int, origin: int
    ) -> pa.RecordBatch:
        shard_ids, columns = pack_by_label(
            hash_integers(shard_key(partial[0])) % num_parts, *partial
        )
        origin_ids = np.full(len(shard_ids), origin)
        return pa.record_batch(
            [shard_ids, origin_ids, *columns], ["shard", "origin", "keys", "counts"]
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partial in _count_occurrences(
            (keys for batch in batches for keys in extract_keys(batch)),
            sizing.held_keys,
        ):
            yield partition_counts(
                partial, min(fan_out, num_shards), TaskContext.get().partitionId()
            )

    def make_combiner(num_parts: int) -> Callable:
        def combine(
            group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for partial in _totals(
                map(unpack_counts, batches), sizing.held_keys, release=True
            ):
                yield partition_counts(partial, num_parts, group_key[1].as_py())

        return combine

    def reduce_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for keys, counts in _totals(
            map(unpack_counts, batches), sizing.held_keys, release=False
        ):
            row = {
                "keys": keys.tobytes(),
                "counts": counts.tobytes(),
                "demand": np.minimum(counts / num_groups, 1).sum(),
            }
            yield pa.RecordBatch.from_pylist([{"shard": group_key[0].as_py()} | row])

    # Tree aggregation: each level merges origins and splits shards, which bounds every task's fan-in and fan-out.
    partials, num_parts, num_origins = (
        df.mapInArrow(pre_aggregate, schema),
        min(fan_out, num_shards),
        math.ceil(num_groups / sizing.fan_in),
    )
    while num_origins > 1 or num_parts < num_shards:
        grouped = partials.withColumn("origin", col("origin") % num_origins).groupBy(
            "shard", "origin"
        )
        num_parts, num_origins = min(num_parts * fan_out, num_shards), math.ceil(
            num_origins / sizing.fan_in
        )
        partials = grouped.applyInArrow(make_combiner(num_parts), schema)
    table = partials.groupBy("shard").applyInArrow(
        reduce_shard, "shard bigint, keys binary, counts binary, demand double"
    )
    return KeyCounts(materialize(table), num_shards, shard_key)


def _build_lookup_partitions(
    counts: KeyCounts, num_groups: float, sizing: TaskSizing
) -> tuple[DataFrame, np.ndarray]:
    """Coalesce small shards, then replicate each one enough to bound the lookup requests per replica.

    Returns the counts keyed by lookup partition ID (``desk``) and the replica count of each coalesced shard. A lookup
    partition serves shard ``desk % num_shards``.
    """
    num_keys = (counts.table.agg(F.sum(octet_length("keys"))).first()[0] or 0) // 8
    num_shards = min(_next_power_of_two(num_keys / sizing.served_keys), counts.shards)
    table = counts.table.withColumn("shard", col("shard") % num_shards)
    min_replicas = math.ceil(num_groups / num_shards)
    required_replicas = table.groupBy("shard").agg(
        ceil(F.sum("demand") * num_groups / sizing.held_keys).alias("desks")
    )
    hot_shards = dict(required_replicas.where(col("desks") > min_replicas).collect())
    hot_shard_map = map_from_arrays(
        *(
            lit(list(values)).cast("array<bigint>")
            for values in (hot_shards, hot_shards.values())
        )
    )
    num_replicas = coalesce(hot_shard_map[col("shard")], lit(min_replicas))
    partition_id = explode(
        sequence("shard", num_replicas * num_shards - 1, lit(num_shards))
    ).alias("desk")
    return table.select(partition_id, "keys", "counts"), np.array(
        [hot_shards.get(shard, min_replicas) for shard in range(num_shards)]
    )


def _lookup_requested_keys(requests: pa.Table, lookup: KeyFunction) -> pa.Table:
    keys, offsets = unpack(requests["keys"], np.uint64)
    unique_keys, codes = factorize(keys)
    values = lookup(unique_keys).astype(np.float64)[codes]
    return pa.table(
        {
            "asker": requests["asker"],
            "keys": pack(keys, offsets),
            "values": pack(values, offsets),
        }
    )


def _make_value_lookup(responses: pa.Table) -> KeyFunction:
    unique_keys, codes = factorize(unpack(responses["keys"], np.uint64)[0])
    index = pd.Index(unique_keys)
    values = np.zeros(len(unique_keys))
    values[codes] = unpack(responses["values"], np.float64)[0]
    return lambda keys: values[index.get_indexer(keys)]


def summarize_with_key_counts(
    documents: DataFrame,
    counts: KeyCounts,
    extract_keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    evaluate: Callable[[np.ndarray, Counts], np.ndarray],
    summarize: Callable[[pa.StringArray, KeyFunction], dict[str, np.ndarray]],
    columns: str,
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Return each document's ``doc_id`` and the ``columns`` that ``summarize`` computes from its ``text``.

    Documents are hash-partitioned into groups. Each group sends its distinct keys to their shards, where ``evaluate``
    computes a value for each key from the counts that share its shard key. ``summarize`` then receives a block of texts
    and a lookup function from keys to those values. The texts are shuffled once.
    """
    df = documents.select("doc_id", "text")
    num_full_groups = max(math.ceil(measure_corpus(df)[1] / sizing.group_bytes), 1)
    num_groups = max(num_full_groups, get_shuffle_partitions(df))
    # A group's distinct key count grows roughly as the square root of its size, so many small groups generate the
    # lookup load of fewer full-size groups.
    replicas, replica_counts = _build_lookup_partitions(
        counts, math.sqrt(num_groups * num_full_groups), sizing
    )
    num_shards = len(replica_counts)
    shard_key = counts.family
    fan_out = _next_power_of_two(sizing.fan_out)

    def route_keys(
        keys: np.ndarray, requester_id: int, num_input_parts: int
    ) -> pa.RecordBatch:
        """Route keys with equal shard IDs modulo ``num_input_parts`` to lookup partitions or the next relay level."""
        num_parts = min(num_input_parts * fan_out, num_shards)
        replica_id = requester_id // num_input_parts
        shard_ids, (packed_keys,) = pack_by_label(
            hash_integers(shard_key(keys)) % num_parts, keys
        )
        target_replicas = (
            replica_id % replica_counts[shard_ids]
            if num_parts == num_shards
            else replica_id // fan_out
        )
        arrays = [
            target_replicas * num_parts + shard_ids,
            np.full(len(shard_ids), requester_id, np.int32),
            packed_keys,
        ]
        return pa.record_batch(arrays, ["desk", "asker", "keys"])

    def build_requests(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for keys, _ in _count_occurrences(
            (keys for batch in batches for keys in extract_keys(batch)),
            sizing.held_keys,
        ):
            yield route_keys(keys, group_key[0].as_py(), 1)

    def serve_requests(requests: pa.Table, shard_counts: pa.Table) -> pa.Table:
        return _lookup_requested_keys(
            requests, lambda keys: evaluate(keys, unpack_counts(shard_counts))
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _lookup_requested_keys(requests, _make_value_lookup(responses))

    def resolve_requests(requests: DataFrame, num_parts: int) -> DataFrame:
        def relay_requests(incoming: pa.Table) -> pa.Table:
            return pa.table(
                route_keys(
                    factorize(unpack(incoming["keys"], np.uint64)[0])[0],
                    incoming["desk"][0].as_py(),
                    num_parts,
                )
            )

        by_partition = requests.groupBy("desk")
        if num_parts >= num_shards:
            return by_partition.cogroup(replicas.groupBy("desk")).applyInArrow(
                serve_requests, _LOOKUP_RESPONSE_SCHEMA
            )
        responses = resolve_requests(
            by_partition.applyInArrow(relay_requests, _LOOKUP_REQUEST_SCHEMA),
            num_parts * fan_out,
        )
        by_relay = responses.selectExpr(
            "BIGINT(asker) AS relay", "keys", "values"
        ).groupBy("relay")
        return by_partition.cogroup(by_relay).applyInArrow(
            relay_responses, _LOOKUP_RESPONSE_SCHEMA
        )

    def summarize_group(group: pa.Table, responses: pa.Table) -> pa.Table:
        lookup = _make_value_lookup(responses)
        chunks = group["text"].chunks
        summaries = [
            pa.table(summarize(texts, lookup))
            for chunk in chunks
            for _, texts in blocks(chunk)
        ]
        return pa.concat_tables(summaries).add_column(0, "doc_id", group["doc_id"])

    group_id = pmod(xxhash64("doc_id", "text"), lit(num_groups)).cast("int")
    grouped = group_round_robin(df.withColumn("group", group_id), "group", num_groups)
    by_requester = group_round_robin(
        resolve_requests(
            grouped.applyInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA), fan_out
        ),
        "asker",
        num_groups,
    )
    id_type = df.schema["doc_id"].dataType.simpleString()
    return grouped.cogroup(by_requester).applyInArrow(
        summarize_group, f"doc_id {id_type}, {columns}"
    )

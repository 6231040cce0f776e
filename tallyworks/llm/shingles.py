"""TF-IDF weighted word shingles, with exact document frequencies over a whole corpus.

Texts are read once and never shuffled. Each block of documents sends its distinct shingles to the buckets that count
them, using the multi-hop shuffle in ``routing``. Only shingles found in multiple documents are returned along the same
route. The rest can't match another document, so only their count is needed.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyworks.llm.arrays import (
    lengths_to_offsets,
    hash_integers,
    factorize,
    offsets_to_row_indices,
    pack,
    pack_by_label,
    lookup_indices,
    concat_ranges,
    row_sums,
    runs,
    sum_by_key,
    unpack,
    take_or_zero,
)
from tallyworks.llm.routing import FAN_OUT, Network, group_round_robin
from tallyworks.llm.texts import (
    blocks,
    measure_corpus,
    normalize_texts,
    add_boundary_markers,
    hash_byte_runs,
    hash_words,
)
from tallyworks.operators.joins import get_shuffle_partitions

# A block has fewer than 65,536 rows, so its row indices and document counts fit in uint16.
_BLOCK_BYTES = 4 << 20
_BUCKET_BYTES = 8 << 20

# Each row packs shingles from one block, with their row indices in the block and their document frequencies.
# A block's metadata row has no frequencies: it holds the repeat occurrences, document ids and shingles per document.
_PACK_DDL = "block bigint, bucket int, shingles binary, rows binary, documents binary, doc_ids binary, sizes binary"
_PACK_SCHEMA = pa.schema(
    {"block": pa.int64(), "bucket": pa.int32()}
    | dict.fromkeys(["shingles", "rows", "documents", "doc_ids", "sizes"], pa.binary())
)

PROFILE_SCHEMA = "doc_id bigint, shingles binary, weights binary, own_weight double, mean_weight double"


def hash_shingles(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``width`` consecutive words, and return the hashes with per-text offsets.

    A shorter text produces a single shingle. So does a text with no words, which then matches only identical text.
    """
    word_hashes, word_offsets = hash_words(normalize_texts(texts))
    lengths = np.diff(word_offsets)
    padded = np.insert(
        word_hashes, np.repeat(word_offsets[1:], np.maximum(width - lengths, 0)), 0
    )
    starts = lengths_to_offsets(np.maximum(lengths, width))[:-1]

    wordless_rows = np.flatnonzero(lengths == 0)
    data, offsets = add_boundary_markers(texts.take(wordless_rows), b" ", b"\xff")
    padded[starts[wordless_rows]], _ = hash_byte_runs(data, offsets, data != 0xFF)

    num_windows = len(padded) - width + 1
    sums = np.zeros(num_windows, np.uint64)
    for shift, factor in enumerate(hash_integers(np.arange(width)) | 1):
        sums += padded[shift : shift + num_windows] * factor
    counts = np.maximum(lengths - width + 1, 1)
    return hash_integers(sums[concat_ranges(starts, counts)]), lengths_to_offsets(
        counts
    )


def _partition_into_packs(
    sender: int,
    targets: np.ndarray,
    shingles: np.ndarray,
    rows: np.ndarray,
    doc_freqs: np.ndarray,
) -> pa.Table:
    buckets, columns = pack_by_label(targets, shingles, rows, doc_freqs)
    nulls = pa.nulls(len(buckets), pa.binary())
    return pa.table(
        [np.full(len(buckets), sender), buckets, *columns, nulls, nulls], _PACK_SCHEMA
    )


def _build_block_packs(
    block_id: int,
    doc_ids: np.ndarray,
    texts: pa.StringArray,
    width: int,
    network: Network,
) -> pa.Table:
    shingles, offsets = hash_shingles(texts, width)
    rows = offsets_to_row_indices(offsets).astype(np.uint16)
    distinct, codes = factorize(shingles)
    is_repeat = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    first_rows = rows[~is_repeat]
    repeat_rows = rows[is_repeat]
    repeat_codes = codes[is_repeat].astype(np.int64)

    other_doc_pairs, _ = runs(
        np.sort(
            (repeat_codes << 16 | repeat_rows)[repeat_rows != first_rows[repeat_codes]]
        )
    )
    doc_freqs = (
        1 + np.bincount(other_doc_pairs >> 16, minlength=len(distinct))
    ).astype(np.uint16)

    sender = int(hash_integers(np.array([block_id]))[0]) % network.tasks
    metadata_cols = [
        [values.tobytes()]
        for values in (shingles[is_repeat], repeat_rows, doc_ids, np.diff(offsets))
    ]
    metadata = pa.table(
        [[block_id], [sender], *metadata_cols[:2], [None], *metadata_cols[2:]],
        _PACK_SCHEMA,
    )
    count_packs = _partition_into_packs(
        block_id, network.targets(distinct, 0, sender), distinct, first_rows, doc_freqs
    )
    return pa.concat_tables([count_packs, metadata])


def _unpack_shingle_counts(packs: pa.Table, hop: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack shingles and their document frequencies, which are uint16 on the first hop and int64 on later hops."""
    count_packs = packs.filter(pc.is_valid(packs["documents"]))
    return (
        unpack(count_packs["shingles"], np.uint64)[0],
        unpack(count_packs["documents"], np.int64 if hop else np.uint16)[0],
    )


def _build_frequency_responses(packs: pa.Table, doc_freqs: np.ndarray) -> pa.Table:
    """Build each sender's response from its shingles that occur in multiple documents. Metadata rows pass through."""
    is_metadata = pc.is_null(packs["documents"])
    count_packs = packs.filter(pc.invert(is_metadata))
    (shingles, offsets), (rows, _) = unpack(count_packs["shingles"], np.uint64), unpack(
        count_packs["rows"], np.uint16
    )
    shared_indices = np.flatnonzero(doc_freqs > 1)
    shared_offsets = np.searchsorted(shared_indices, offsets)
    columns = [
        pack(values[shared_indices], shared_offsets)
        for values in (shingles, rows, doc_freqs)
    ]
    responses = pa.table(
        [*count_packs.columns[:2], *columns, *count_packs.columns[5:]], _PACK_SCHEMA
    )
    return pa.concat_tables(
        [
            responses.filter(np.diff(shared_offsets) > 0),
            packs.filter(is_metadata).cast(_PACK_SCHEMA),
        ]
    )


def _resolve_document_frequencies(
    packs: DataFrame, network: Network, hop: int = 0
) -> DataFrame:
    """Return the document frequency responses for all packs. A task's counts are complete only after the last hop."""

    def aggregate_and_respond(requests: pa.Table) -> pa.Table:
        shingles, doc_freqs = _unpack_shingle_counts(requests, hop)
        _, codes = factorize(shingles)
        return _build_frequency_responses(
            requests, np.bincount(codes, doc_freqs).astype(np.int64)[codes]
        )

    def aggregate_and_forward(requests: pa.Table) -> pa.Table:
        bucket, (shingles, doc_freqs) = requests["bucket"][0].as_py(), sum_by_key(
            *_unpack_shingle_counts(requests, hop)
        )
        rows = np.zeros(len(shingles), np.uint16)
        return _partition_into_packs(
            bucket,
            network.targets(shingles, hop + 1, bucket),
            shingles,
            rows,
            doc_freqs,
        )

    def propagate_totals(requests: pa.Table, totals: pa.Table) -> pa.Table:
        shared, doc_freqs = _unpack_shingle_counts(totals, hop + 1)
        return _build_frequency_responses(
            requests,
            take_or_zero(
                doc_freqs,
                lookup_indices(shared, _unpack_shingle_counts(requests, hop)[0]),
            ),
        )

    by_bucket = group_round_robin(packs, "bucket", network.tasks)
    if hop == network.hops - 1:
        return by_bucket.applyInArrow(aggregate_and_respond, _PACK_DDL)
    totals = _resolve_document_frequencies(
        by_bucket.applyInArrow(aggregate_and_forward, _PACK_DDL), network, hop + 1
    )
    responses = totals.selectExpr("INT(block) AS asker", "shingles", "documents")
    return by_bucket.cogroup(
        group_round_robin(responses, "asker", network.tasks)
    ).applyInArrow(propagate_totals, _PACK_DDL)


def _build_block_profiles(
    packs: pa.Table, num_documents: int, smoothing: float, min_shared: float
) -> pa.Table:
    is_metadata = pc.is_null(packs["documents"])
    metadata = packs.filter(is_metadata)
    responses = packs.filter(pc.invert(is_metadata))
    (doc_ids, _), (shingle_counts, _) = unpack(metadata["doc_ids"], np.int64), unpack(
        metadata["sizes"], np.int64
    )

    def compute_idf(doc_freqs: np.ndarray | int) -> np.ndarray:
        pseudocount = 1 + smoothing * num_documents
        return 1 + np.log((num_documents + pseudocount) / (doc_freqs + pseudocount))

    shared, _ = unpack(responses["shingles"], np.uint64)
    sort_order = np.argsort(shared)
    shared = shared[sort_order]
    shared_idf = compute_idf(unpack(responses["documents"], np.int64)[0][sort_order])

    codes = lookup_indices(shared, unpack(packs["shingles"], np.uint64)[0])
    rows = unpack(packs["rows"], np.uint16)[0].astype(np.int64)
    entries, run_offsets = runs(np.sort((rows << 32 | codes)[codes >= 0]))
    codes = entries & 0xFFFFFFFF
    term_freqs = np.diff(run_offsets)
    offsets = np.searchsorted(entries >> 32, np.arange(len(doc_ids) + 1))

    weights = term_freqs * shared_idf[codes]
    unshared_weight = (shingle_counts - row_sums(term_freqs, offsets)) * compute_idf(1)
    total_weight = row_sums(weights, offsets) + unshared_weight
    profiles = {
        "doc_id": doc_ids,
        "shingles": pack(shared[codes], offsets),
        "weights": pack(weights, offsets),
        "own_weight": unshared_weight,
        "mean_weight": total_weight / shingle_counts,
    }
    return pa.table(profiles).filter(1 - unshared_weight / total_weight >= min_shared)


def build_shingle_profiles(
    documents: DataFrame,
    width: int,
    smoothing: float,
    min_shared: float = 0,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compute the TF-IDF weighted shingles of each row of ``documents`` (a non-null ``doc_id``, and ``text``).

    A shingle's weight is its count in the text times ``1 + ln((N + s) / (n + s))``, where ``n`` is its document
    frequency, ``N`` is the number of rows and ``s`` is ``1 + smoothing * N``.

    ``shingles`` packs the ascending 64-bit hashes of the shingles shared with other rows, and ``weights`` packs their
    weights as doubles. ``own_weight`` is the total weight of the unshared shingles, and ``mean_weight`` is the overall
    weight divided by the shingle count. Rows whose shared fraction of weight is below ``min_shared`` are dropped, since
    no other row can reach that similarity to them.
    """
    num_documents, corpus_bytes = measure_corpus(documents)
    network = Network.reaching(
        max(math.ceil(corpus_bytes / _BUCKET_BYTES), get_shuffle_partitions(documents)),
        fan_out,
    )

    def emit_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for row_slice, texts in blocks(batch["text"], _BLOCK_BYTES):
                yield from _build_block_packs(
                    next(block_ids), doc_ids[row_slice], texts, width, network
                ).to_batches()

    def build_profiles(packs: pa.Table) -> pa.Table:
        return _build_block_profiles(packs, num_documents, smoothing, min_shared)

    # Sort to make blocks deterministic, so a retried task's packs match those that other tasks have already read.
    ordered = documents.selectExpr(
        "CAST(doc_id AS BIGINT)", "text"
    ).sortWithinPartitions("doc_id", "text")
    return (
        _resolve_document_frequencies(
            ordered.mapInArrow(emit_packs, _PACK_DDL), network
        )
        .groupBy("block")
        .applyInArrow(build_profiles, PROFILE_SCHEMA)
    )

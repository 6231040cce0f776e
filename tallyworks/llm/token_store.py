"""Write a corpus as indexed raw token ids, and fetch documents by key. See ``token_files`` for the file layout."""

import io
import json
import math
import os
from collections.abc import Callable, Iterator
from typing import BinaryIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    lpad,
    pmod,
    when,
    xxhash64,
)

from tallyworks.llm.arrays import lengths_to_offsets, pack, batch_slices
from tallyworks.llm.library_encoder import LibraryEncoder
from tallyworks.llm.texts import blocks, share
from tallyworks.llm.token_files import (
    IDS,
    INDEX,
    LENGTH_DTYPE,
    LENGTHS,
    MANIFEST_FILE,
    FILE_NUMBER_DIGITS,
    SLOT_DTYPE,
    IndexPartition,
    MountedFolder,
    TokenFiles,
    index_bytes,
    assign_index_partitions,
    open_numbered_file,
    read_ranges,
)
from tallyworks.operators.joins import (
    lookup_join,
    get_shuffle_partitions,
    union_by_name,
)
from tallyworks.operators.ordering import with_running_sums
from tallyworks.sources.folders import Folder
from tallyworks.sources.literals import literal_rows
from tallyworks.sources.scratch import materialize
from tallyworks.sources.stored_files import literal_path

KEYS_PER_INDEX_PARTITION = 250_000
SHARD_BYTES = 16 << 20

_FILE_SCHEMA = "kind string, number bigint, content binary"
_INDEX_ENTRY_SCHEMA = "doc_id bigint, shard bigint, offset bigint, n_tokens bigint"
_SHARDS_PER_TASK = 10**6
_BLOCK_BYTES = 10 << 20
_IDS_PER_BATCH = 1 << 20


def _index_partition_column(parts: int) -> Column:
    @arrow_udf("bigint")
    def get_partition_ids(keys: pa.Array) -> pa.Array:
        return pa.array(assign_index_partitions(keys.to_numpy(), parts))

    return get_partition_ids("doc_id").alias("number")


def _file(kind: str, number: int, content: bytes) -> pa.RecordBatch:
    return pa.record_batch({"kind": [kind], "number": [number], "content": [content]})


def _write_files(files_df: DataFrame, run: str, terminator: bytes) -> None:
    """Write one file per row. Spark's text writer passes raw bytes through and appends ``terminator`` to each row."""
    output_df = files_df.select(
        "kind",
        lpad("number", FILE_NUMBER_DIGITS, "0").alias("number"),
        col("content").cast("string"),
    )
    writer = (
        output_df.write.mode("append")
        .partitionBy("kind", "number")
        .option("encoding", "ISO-8859-1")
    )
    writer.text(run, compression="none", lineSep=terminator.decode("latin-1"))


def _read_files(spark: SparkSession, run: str, kind: str) -> DataFrame:
    if not Folder(spark, run).has(f"kind={kind}"):
        return literal_rows(spark, [], "number bigint, content binary")
    files_df = spark.read.format("binaryFile").load(literal_path(f"{run}/kind={kind}"))
    return files_df.select(col("number").cast("bigint"), "content")


def _encode_shards(
    rows: DataFrame,
    encoder: LibraryEncoder,
    end_id: int | None,
    id_type: str,
    shard_bytes: int,
) -> DataFrame:
    """Tokenize each range partition into shards. A shard's final ``end_id`` is stripped, as the writer appends it."""
    broadcast_encoder = share(rows.sparkSession, encoder)

    def iter_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytearray, bytearray]]:
        ids_buffer = bytearray()
        lengths_buffer = bytearray()
        last_key = None
        for batch in batches:
            for row_slice, texts in blocks(
                batch["text"], min(_BLOCK_BYTES, shard_bytes)
            ):
                keys = batch["doc_id"][row_slice]
                if len(ids_buffer) + len(lengths_buffer) >= shard_bytes and (
                    last_key is None or last_key != keys[0].as_py()
                ):
                    yield ids_buffer, lengths_buffer
                    ids_buffer = bytearray()
                    lengths_buffer = bytearray()
                id_lists = broadcast_encoder.value.encode(texts)
                token_ids = id_lists.flatten().to_numpy().astype(id_type)
                lengths = id_lists.value_lengths().to_numpy()
                if end_id is not None:
                    token_ids = np.insert(token_ids, np.cumsum(lengths), end_id)
                    lengths = lengths + 1
                non_null_keys = keys.drop_null().to_numpy()
                last_key = keys[-1].as_py()
                ids_buffer += token_ids.tobytes()
                lengths_buffer += np.rec.fromarrays(
                    [non_null_keys, lengths[: len(non_null_keys)]], LENGTH_DTYPE
                ).tobytes()
        if ids_buffer or lengths_buffer:
            yield ids_buffer, lengths_buffer

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content_slice = slice(None if end_id is None else -np.dtype(id_type).itemsize)
        for shard_id, (ids_buffer, lengths_buffer) in enumerate(
            iter_shards(batches), TaskContext.get().partitionId() * _SHARDS_PER_TASK
        ):
            yield _file(IDS, shard_id, memoryview(ids_buffer)[content_slice].tobytes())
            yield _file(LENGTHS, shard_id, bytes(lengths_buffer))

    # Order rows with a null doc_id by text hash, so they spread across shards instead of skewing one partition.
    sort_keys = [asc_nulls_last("doc_id"), when(isnull("doc_id"), xxhash64("text"))]
    return (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
        .mapInArrow(encode_partition, _FILE_SCHEMA)
    )


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        records = np.frombuffer(
            file["content"], LENGTH_DTYPE, len(file["content"]) // LENGTH_DTYPE.itemsize
        )
        locations = {
            "shard": np.full(len(records), file["number"]),
            "offset": lengths_to_offsets(records["n_tokens"])[:-1],
        }
        yield pa.record_batch(
            {"doc_id": records["doc_id"], **locations, "n_tokens": records["n_tokens"]}
        )


def _write_index(spark: SparkSession, run: str, keys_per_part: int) -> dict[str, int]:
    """Write the index for a run's shards, and return its key count (``keys``) and partition count (``parts``)."""
    entries_df = materialize(
        _read_files(spark, run, LENGTHS).mapInArrow(_entries, _INDEX_ENTRY_SCHEMA)
    )
    shard_sizes_df = entries_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_starts_df = with_running_sums(
        shard_sizes_df, ["shard"], {"end": col("size")}
    ).selectExpr("shard", "end - size AS start")
    span_aggs = [
        F.min("shard").alias("shard"),
        F.min("offset").alias("offset"),
        F.sum("n_tokens").alias("n_tokens"),
    ]
    doc_spans_df = materialize(entries_df.groupBy("doc_id").agg(*span_aggs))
    num_partitions = max(
        math.ceil((num_keys := doc_spans_df.count()) / keys_per_part), 1
    )

    def build_index_file(partition: pa.Table) -> pa.Table:
        return pa.table(
            _file(
                INDEX,
                partition["number"][0].as_py(),
                index_bytes(partition.drop_null()),
            )
        )

    index_df = lookup_join(
        doc_spans_df, materialize(shard_starts_df), "shard"
    ).withColumn("start", expr("start + offset"))
    # Add a placeholder row per partition so that empty partitions also get a file.
    by_partition = union_by_name(
        [
            index_df.select("*", _index_partition_column(num_partitions)),
            spark.range(num_partitions).toDF("number"),
        ]
    ).groupBy("number")
    _write_files(by_partition.applyInArrow(build_index_file, _FILE_SCHEMA), run, b"\0")
    return {"keys": num_keys, "parts": num_partitions}


def write_tokens(
    documents_df: DataFrame,
    path: str | os.PathLike[str],
    encoder: LibraryEncoder,
    end_id: int | None = None,
    keys_per_part: int = KEYS_PER_INDEX_PARTITION,
    shard_bytes: int = SHARD_BYTES,
) -> TokenFiles:
    """Tokenize each ``text``, append ``end_id`` if given, and write the token ids in ascending ``doc_id`` order.

    Token ids are stored as uint16 if the vocabulary fits, otherwise as uint32. Spark writes the files, so ``path`` can
    be on any storage the session can access. Writing the manifest commits the store, and a committed store is never
    overwritten. Each run writes to its own subdirectory, so a failed run is safe to retry.

    Null text is treated as empty, and a very long text produces an oversized shard. Rows with the same ``doc_id`` are
    stored contiguously, ordered by text, and are fetched together. Rows with a null ``doc_id`` are stored last and
    can't be fetched by key. Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents_df.sparkSession
    run = f"run-{uuid4().hex[:12]}"
    folder = Folder(spark, path)
    if folder.has(MANIFEST_FILE):
        raise FileExistsError(f"{folder.path} already holds a token store")
    id_type = "<u2" if max(encoder.largest_id, end_id or 0) < 1 << 16 else "<u4"
    shards_df = _encode_shards(
        documents_df.select(col("doc_id").cast("bigint"), "text"),
        encoder,
        end_id,
        id_type,
        shard_bytes,
    )
    _write_files(shards_df, folder / run, np.array(end_id or 0, id_type).tobytes())
    manifest = {"run": run, "id_type": id_type, "end_id": end_id} | _write_index(
        spark, folder / run, keys_per_part
    )
    folder.create_text(MANIFEST_FILE, json.dumps(manifest))
    return TokenFiles(folder)


def _serve_file_requests(
    requests_df: DataFrame,
    store: TokenFiles,
    kind: str,
    handler: Callable[[BinaryIO, pa.Array], Iterator[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """For each request, open the file given by ``kind`` and ``number`` and pass it to ``handler`` with ``wanted``.

    On a shared mount, tasks open the file directly and read only the requested ranges. Other storage is accessible
    only through Spark, so the requested files are read in full and joined to their requests.
    """
    mount_path = store.uri.removeprefix("file:")
    run = store.run
    if mount_path == store.uri:
        requests_df = materialize(requests_df)
        files_df = _read_files(requests_df.sparkSession, f"{store.uri}/{run}", kind)
        file_numbers_df = materialize(requests_df.select("number").distinct()).filter(
            "number >= 0"
        )
        requests_df = lookup_join(files_df, file_numbers_df, "number", "semi").join(
            requests_df, "number"
        )
    else:
        # Use a fixed partition count: the request rows are small, but each one triggers a lot of I/O.
        requests_df = requests_df.repartition(get_shuffle_partitions(requests_df))

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row_idx in (
            (batch, row_idx) for batch in batches for row_idx in range(len(batch))
        ):
            if "content" in batch.column_names:
                file = io.BytesIO(batch["content"][row_idx].as_py())
            else:
                file = open_numbered_file(
                    MountedFolder(mount_path),
                    run,
                    kind,
                    batch["number"][row_idx].as_py(),
                )
            with file:
                yield from handler(file, batch["wanted"][row_idx].values)

    return requests_df.mapInArrow(process_requests, columns)


def fetch_tokens(
    keys: DataFrame, store: TokenFiles, as_bytes: bool = False
) -> DataFrame:
    """Return one row per distinct ``doc_id`` in ``keys`` that exists in the store. Null and unknown keys are dropped.

    ``start`` is the document's token offset in the corpus, and ``n_tokens`` is its token count. ``ids`` holds the token
    ids as an array or, with ``as_bytes``, as packed little-endian unsigned 32-bit integers.
    """
    id_type = store.id_type

    def lookup_index_entries(
        file: BinaryIO, doc_ids: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        matched_ids, slots = IndexPartition(file).slots(file, doc_ids.to_numpy())
        yield pa.record_batch(
            {"doc_id": matched_ids}
            | {field: slots[field] for field in SLOT_DTYPE.names[1:]}
        )

    def read_token_ids(file: BinaryIO, entries: pa.Array) -> Iterator[pa.RecordBatch]:
        offsets, lengths, doc_ids, starts = (
            values.to_numpy() for values in entries.flatten()
        )
        for rows in batch_slices(lengths, _IDS_PER_BATCH):
            token_ids = read_ranges(
                file, 0, id_type, offsets[rows], lengths[rows]
            ).astype("<i4")
            list_offsets = lengths_to_offsets(lengths[rows])
            ids_column = (
                pack(token_ids, list_offsets)
                if as_bytes
                else pa.ListArray.from_arrays(list_offsets, token_ids)
            )
            columns = [doc_ids[rows], starts[rows], lengths[rows], ids_column]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    doc_ids_df = materialize(
        keys.select(col("doc_id").cast("bigint")).dropna().distinct()
    )
    # Salt the grouping key to cap each request at about one full index partition, even with many unknown keys.
    salt = pmod(
        xxhash64("doc_id"),
        lit(doc_ids_df.count() // (store.parts * KEYS_PER_INDEX_PARTITION) + 1),
    ).alias("portion")
    by_partition = doc_ids_df.select(
        "doc_id", _index_partition_column(store.parts), salt
    ).groupBy("number", "portion")
    index_requests_df = by_partition.agg(collect_list("doc_id").alias("wanted"))
    by_shard = _serve_file_requests(
        index_requests_df,
        store,
        INDEX,
        lookup_index_entries,
        f"{_INDEX_ENTRY_SCHEMA}, start bigint",
    ).groupBy("shard")
    shard_requests_df = by_shard.agg(
        expr("sort_array(collect_list(struct(offset, n_tokens, doc_id, start)))")
    )
    output_schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return _serve_file_requests(
        shard_requests_df.toDF("number", "wanted"),
        store,
        IDS,
        read_token_ids,
        output_schema,
    )

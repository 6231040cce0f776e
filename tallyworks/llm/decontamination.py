"""Benchmark decontamination: detect exact and near-duplicate copies of benchmark items in training documents."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from tallyworks.llm.cgk import ItemIndex
from tallyworks.llm.texts import (
    decode_utf8,
    measure_corpus,
    normalize_texts,
    share,
    make_text_udf,
    hash_words,
)
from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.sources.scratch import materialize

LEAKS_TYPE = "array<struct<item_id: bigint, edits: int, last_word: bigint>>"
_ARROW_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "edits": pa.int32(), "last_word": pa.int64()})
)

_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class LeakPolicy:
    """Match thresholds and index settings for leak detection.

    A passage matches an item if their word-level edit distance (insertions, deletions and substitutions) is at most
    ``max_edit_share`` of the item's word count. ``recall`` is the minimum fraction of passages detected at that
    threshold. The benchmark is indexed in partitions of about ``index_bytes`` of text to bound the broadcast size, and
    each partition requires one pass over the documents. Increase ``min_words`` if the benchmark has items short enough
    to match by chance, such as ``yes``.
    """

    max_edit_share: float = 0.15
    recall: float = 0.98
    index_bytes: int = 16 << 20
    seed: int = 0
    min_words: int = 1

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_share <= 0.3 and 0 < self.recall <= 0.999):
            raise ValueError(
                "The edit share must lie between 0 and 0.3, and the recall above 0 and at most 0.999"
            )


def _partition_benchmark(benchmark: DataFrame, index_bytes: int) -> list[DataFrame]:
    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    num_parts = max(math.ceil(measure_corpus(items)[1] / index_bytes), 1)
    return [
        items.filter(pmod(xxhash64("item_id", "text"), lit(num_parts)) == part)
        for part in range(num_parts)
    ]


def _build_leaks_column(partition: DataFrame, policy: LeakPolicy) -> Column:
    items = partition.toArrow().sort_by(
        [("item_id", "ascending"), ("text", "ascending")]
    )
    word_hashes, offsets = hash_words(
        normalize_texts(decode_utf8(items["text"].combine_chunks()))
    )
    index = ItemIndex(
        word_hashes,
        offsets,
        policy.max_edit_share,
        policy.recall,
        policy.seed,
        policy.min_words,
    )
    broadcast_index = share(
        partition.sparkSession, (index, items["item_id"].to_pylist())
    )

    def find_leaks(texts: pa.StringArray) -> pa.Array:
        index, item_ids = broadcast_index.value
        matches = index.matches(*hash_words(normalize_texts(texts)))
        leaks = [
            [(item_ids[item_idx], *match) for item_idx, match in doc_matches.items()]
            for doc_matches in matches
        ]
        return pa.array(leaks, _ARROW_LEAKS_TYPE)

    return make_text_udf(find_leaks, LEAKS_TYPE, _BLOCK_BYTES)("text").alias("leaks")


def _search_documents(
    documents: DataFrame, benchmark: DataFrame, policy: LeakPolicy
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``leaks``.

    Passes before the last materialize only their matches, keyed by a digest of the text.
    """
    *prior_partitions, last_partition = _partition_benchmark(
        benchmark, policy.index_bytes
    )
    if not prior_partitions:
        return documents.select(
            struct("*").alias("row"), _build_leaks_column(last_partition, policy)
        )
    digest = sha2("text", 224).alias("digest")
    passes = (
        documents.select(digest, _build_leaks_column(partition, policy))
        for partition in prior_partitions
    )
    matches = union_by_name(
        materialize(df.select("digest", explode("leaks").alias("leak")))
        for df in passes
    )
    leaks_by_digest = materialize(
        matches.groupBy("digest").agg(collect_set("leak").alias("earlier"))
    )
    rows = documents.select(struct("*").alias("row"), digest)
    joined = lookup_join(rows, leaks_by_digest, "digest", "left").withColumn(
        "text", col("row.text")
    )
    return joined.select(
        "row",
        concat(
            coalesce("earlier", array()), _build_leaks_column(last_partition, policy)
        ).alias("leaks"),
    )


def with_leaks(
    documents: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) found in each row's ``text``.

    Entries are sorted by item ID and give the word-level edit distance (``edits``) and zero-based end position
    (``last_word``) of the closest match. Case, punctuation and whitespace are ignored. Every item-sized window of the
    full text is embedded and hashed as described in ``cgk``, and each collision is verified by exact edit distance, so
    there are no false positives. Rows are evaluated independently, and a single-partition benchmark needs no shuffle.

    Null and empty texts have no matches, and empty input produces empty output. Items under five words require an exact
    match, and items with no words are ignored. Benchmark items are deduplicated, and an empty benchmark yields empty
    arrays. An existing ``leaks`` column is replaced.
    """
    return _search_documents(documents.drop("leaks"), benchmark, policy).select(
        "row.*", sort_array("leaks").alias("leaks")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Drop rows flagged by ``with_leaks``. All others, including null texts and duplicates, are returned unchanged."""
    return (
        _search_documents(documents, benchmark, policy)
        .filter("size(leaks) = 0")
        .select("row.*")
    )

"""A weighted de Bruijn graph of a corpus, which provides the count of every frequent phrase.

With an ``order`` of 3, each word trigram is an edge from the node of its first two words to the node of its last two.
Only edges are counted directly. A node's count is the sum of its outgoing edge counts plus the number of text segments
that end at it. Counts of shorter prefixes are rolled up the same way, down to the total word count.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, split

from tallyworks.llm.arrays import lengths_to_offsets, pack
from tallyworks.llm.string_counts import FAN_OUT, find_frequent_keys
from tallyworks.llm.texts import blocks, measure_corpus, add_boundary_markers
from tallyworks.operators.joins import (
    lookup_join,
    get_shuffle_partitions,
    union_by_name,
)
from tallyworks.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"

SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"

_WORD, _SPACE, _END = 0, 1, 2
_BYTE_CLASSES = np.array(
    [
        _END if byte in SEGMENT_DELIMITERS else _SPACE if byte in SPACES else _WORD
        for byte in range(256)
    ],
    np.uint8,
)

_BLOCK_BYTES = 3 << 20


class TaskSizing(NamedTuple):
    """Bytes of input text per aggregation task, and the maximum shuffle fan-out. Neither affects the counts."""

    bucket_bytes: int = 5 << 20
    fan_out: int = FAN_OUT


class PhraseGraph(NamedTuple):
    """The subgraph that meets the minimum count, per ``lang``.

    ``nodes`` has the ``count`` of each ``phrase`` with fewer words (``size``) than ``order``; the empty phrase holds
    the total word count. ``paths`` holds the compacted edges: sequences of ``words`` that always occur together, in
    which every edge occurs ``count`` times.
    """

    order: int
    nodes: DataFrame
    paths: DataFrame

    def edges(self) -> DataFrame:
        """Return one row per edge, with the columns of ``nodes`` plus ``path_words``, the length of its path in words."""
        edges_expr = f"transform(sequence(1, size(words) - {self.order - 1}), at -> slice(words, at, {self.order}))"
        exploded = self.paths.selectExpr(
            "lang",
            "count",
            "size(words) AS path_words",
            f"explode({edges_expr}) AS edge",
        )
        return exploded.selectExpr(
            "lang",
            "array_join(edge, ' ') AS phrase",
            f"{self.order} AS size",
            "count",
            "path_words",
        )


def _walk(
    texts: pa.StringArray, order: int
) -> tuple[pa.StringArray, np.ndarray, list[np.ndarray]]:
    """Tokenize texts and return the vocabulary, each word's row index, and the edge starting at each word.

    An edge consists of ``order`` word ids, padded with -1 if it runs past the end of its segment.
    """
    data, offsets = add_boundary_markers(
        pc.ascii_lower(texts), b"", SEGMENT_DELIMITERS[:1]
    )
    byte_classes = _BYTE_CLASSES[data]
    in_word = byte_classes == _WORD
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    encoded = (
        pack(data[in_word], lengths_to_offsets(stops - starts))
        .view(pa.string())
        .dictionary_encode()
    )

    padding = np.full(order, -1, np.int32)
    word_ids = np.append(encoded.indices.to_numpy(), padding)
    segment_ids = np.append(
        np.searchsorted(np.flatnonzero(byte_classes == _END), starts), padding
    )
    windows = [slice(shift, shift + len(starts)) for shift in range(order)]
    edges = [
        np.where(segment_ids[window] == segment_ids[windows[0]], word_ids[window], -1)
        for window in windows
    ]
    return encoded.dictionary, np.searchsorted(offsets, starts, "right") - 1, edges


def _count_block_phrases(
    texts: pa.StringArray, labels: pa.StringArray, order: int
) -> pa.Table:
    """Count the edges and nodes in one block, keyed by label and words.

    An edge truncated by the end of a segment is not a phrase, but it still counts toward the segment's last node.
    Like edge counts, node counts are additive across blocks, so no task needs all the edges of a high-degree node.
    """
    vocabulary, row_indices, edges = _walk(texts, order)
    encoded = labels.dictionary_encode()
    key_cols = ["label", *map(str, range(order))]
    rollup = pa.table(
        [
            encoded.indices.take(row_indices),
            *edges,
            np.ones(len(row_indices), np.int64),
        ],
        [*key_cols, "count"],
    )
    counts = []
    while key_cols:
        rollup = (
            rollup.group_by(key_cols, use_threads=False)
            .aggregate([("count", "sum")])
            .rename_columns([*key_cols, "count"])
        )
        complete = rollup.filter(pc.greater_equal(rollup[key_cols[-1]], 0))
        key_parts = [
            encoded.dictionary.take(complete["label"]),
            *(vocabulary.take(complete[name]) for name in key_cols[1:]),
        ]
        counts.append(
            pa.table(
                {
                    "key": pc.binary_join_element_wise(*key_parts, " "),
                    "count": complete["count"],
                }
            )
        )
        key_cols.pop()
    return pa.concat_tables(counts)


def _find_frequent_phrases(
    documents: DataFrame, order: int, min_count: int, sizing: TaskSizing
) -> DataFrame:
    def count_phrases(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for row_slice, texts in blocks(batch["text"], _BLOCK_BYTES):
            yield _count_block_phrases(
                texts, batch["label"][row_slice].cast(pa.string()), order
            )

    # Hex-encode the language so that it is a single word in the key, even if its name contains spaces.
    labelled = documents.select(
        F.hex(coalesce("lang", lit(UNKNOWN_LANGUAGE))).alias("label"), "text"
    )
    num_buckets = max(
        math.ceil(measure_corpus(labelled)[1] / sizing.bucket_bytes),
        get_shuffle_partitions(labelled),
    )
    frequent_keys = find_frequent_keys(
        labelled, count_phrases, min_count, num_buckets, sizing.fan_out
    )
    return frequent_keys.withColumn("parts", split("key", " ")).selectExpr(
        "CAST(unhex(parts[0]) AS STRING) AS lang",
        "array_join(slice(parts, 2, size(parts)), ' ') AS phrase",
        "size(parts) - 1 AS size",
        "count",
    )


def _find_unary_links(edges: DataFrame, nodes: DataFrame, order: int) -> DataFrame:
    """Find edges that always follow the same predecessor (``via``), which in turn is always followed by them.

    This holds when both edges have the same count as the node between them. At most one edge on each side of a node can.
    """
    candidates = [
        edges.selectExpr(
            "lang",
            "count",
            f"substring_index(phrase, ' ', {order - 1}) AS node",
            "phrase",
        ),
        edges.selectExpr(
            "lang",
            "count",
            f"substring_index(phrase, ' ', {1 - order}) AS node",
            "phrase AS via",
        ),
        nodes.filter(col("size") == order - 1).selectExpr(
            "lang", "count", "phrase AS node", "true AS whole_flow"
        ),
    ]
    grouped = union_by_name(candidates).groupBy("lang", "node", "count")
    links = grouped.agg(
        *(F.max(name).alias(name) for name in ("phrase", "via", "whole_flow"))
    )
    return links.dropna().select("lang", "phrase", "via")


def _compact_unary_paths(edges: DataFrame, nodes: DataFrame, order: int) -> DataFrame:
    """Merge the edges of each unary path by pointer jumping, which doubles the distance covered in each iteration."""
    pending = materialize(
        _find_unary_links(edges, nodes, order).withColumn("place", lit(1))
    )
    resolved = [pending.limit(0)]
    while not pending.isEmpty():
        pointers = union_by_name([pending, *resolved]).selectExpr(
            "lang", "phrase AS via", "via AS next", "place AS further"
        )
        jumped = materialize(
            lookup_join(pending, pointers, ["lang", "via"], "left").selectExpr(
                "lang",
                "phrase",
                "nvl(next, via) AS via",
                "place + nvl(further, 0) AS place",
                "next IS NULL AS found",
            )
        )
        resolved.append(jumped.filter("found").drop("found"))
        pending = jumped.filter("NOT found").drop("found")

    suffix_expr = "collect_list(struct(place, substring_index(phrase, ' ', -1) AS word)) FILTER (WHERE place > 0)"
    return (
        edges.join(union_by_name(resolved), ["lang", "phrase"], "left")
        .groupBy("lang", "count", coalesce("via", "phrase").alias("first_edge"))
        .agg(expr(f"sort_array({suffix_expr}).word AS later"))
        .selectExpr("lang", "split(first_edge, ' ') || later AS words", "count")
    )


def build_graph(
    documents: DataFrame, order: int, min_count: int, sizing: TaskSizing = TaskSizing()
) -> PhraseGraph:
    """Build the graph of the full texts per ``lang``, dropping edges and nodes with a count below ``min_count``.

    Texts are lowercased (ASCII only), then split into segments on ``SEGMENT_DELIMITERS`` and into words on ``SPACES``.
    """
    if order < 2:
        raise ValueError("An edge has at least two words")
    phrases = materialize(_find_frequent_phrases(documents, order, min_count, sizing))
    nodes = phrases.filter(col("size") < order)
    edges = phrases.filter(col("size") == order)
    return PhraseGraph(
        order, nodes, materialize(_compact_unary_paths(edges, nodes, order))
    )

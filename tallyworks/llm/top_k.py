"""Exact k-nearest-neighbour search using columnar branch and bound (de Vries, Mamoulis, Nes and Kersten, 2002).

Queries and candidates are hash-partitioned into blocks, and each (query block, candidate block) pair forms a *tile*. A
tile stores its vectors in dimension-major order and accumulates scores a few dimensions at a time. The remaining
dimensions can add at most the product of the two vectors' remaining norms (Cauchy-Schwarz), so pairs that can no longer
reach a query's current top k are pruned early.

The lowest score in that top k is the query's *threshold* (the ``floor`` column). Tiles of the first candidate block
initialize their thresholds by fully scoring the most promising pairs first. Their results seed all other tiles.
"""

import math
from collections import Counter
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when
from pyspark.sql.types import IntegralType

from tallyworks.llm.arrays import concat_ranges, runs
from tallyworks.operators.joins import union_by_name
from tallyworks.operators.ordering import get_top_rows_per_group
from tallyworks.sources.scratch import materialize

BLOCK_VALUES = 1 << 19

_MAX_TASKS = 50_000
_DIMENSION_BLOCKS = 16
_QUERIES_PER_BATCH = 128
_CANDIDATES_PER_BATCH = 2048

# Switch from dense to per-pair scoring once less than this fraction of the sampled pairs survives pruning.
_COMPACTION_THRESHOLD = 0.5
_SAMPLED_CANDIDATES = 64

# Number of pairs to fully score up front for each result a query needs.
_PROBES = 3


class _Columns(NamedTuple):
    """Dimension-major vectors, each with its initial score and its remaining norm after every dimension block."""

    ids: np.ndarray
    blocks: list[np.ndarray]
    start: np.ndarray
    remaining: np.ndarray
    is_whole: bool

    @classmethod
    def of(
        cls, ids: np.ndarray, values: np.ndarray, initial_scores: np.ndarray
    ) -> "_Columns":
        blocks = np.array_split(values, _DIMENSION_BLOCKS)
        squared_norms = np.array(
            [np.square(block, dtype=np.float64).sum(axis=0) for block in blocks]
            + [np.zeros(len(ids))]
        )
        suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        # Add a margin for rounding error, so an upper bound never falls below the true score.
        return cls(
            ids,
            blocks,
            initial_scores,
            suffix_norms[1:] + 1e-5 * suffix_norms[0],
            bool((values == np.rint(values)).all()),
        )

    def part(self, span: slice) -> "_Columns":
        blocks = [block[:, span] for block in self.blocks]
        return _Columns(
            self.ids[span],
            blocks,
            self.start[span],
            self.remaining[:, span],
            self.is_whole,
        )


def _estimate_score_thresholds(
    partial_scores: np.ndarray, remaining_steps: list[tuple], k: int, stats: Counter
) -> np.ndarray:
    """Return each query's k-th best full score among the pairs with the highest ``partial_scores``."""
    num_probes = min(_PROBES * k, partial_scores.shape[1])
    probe_idx = np.argpartition(partial_scores, -num_probes, axis=1)[:, -num_probes:]
    full_scores = np.take_along_axis(partial_scores, probe_idx, axis=1)
    for query_block, candidate_block, *_ in remaining_steps:
        full_scores += np.einsum(
            "dq,dqp->qp", query_block, candidate_block[:, probe_idx]
        )
        stats["products"] += len(candidate_block) * full_scores.size
    return np.partition(full_scores, -k, axis=1)[:, -k]


def find_pairs_above_threshold(
    queries: _Columns,
    candidates: _Columns,
    thresholds: np.ndarray,
    k: int,
    stats: Counter,
) -> tuple[np.ndarray, ...]:
    """Return the query indices, candidate indices and scores of all pairs that meet their query's threshold.

    A few pairs below the threshold may also be returned. Queries without a threshold are assigned one that at least
    ``k`` of these candidates meet. The multiplication count is added to ``stats``.
    """
    steps = list(
        zip(queries.blocks, candidates.blocks, queries.remaining, candidates.remaining)
    )
    needs_thresholds = np.isinf(thresholds).any() and k <= len(candidates.ids)
    scores = queries.start[:, None] + candidates.start
    while steps:
        query_block, candidate_block, query_norms, candidate_norms = steps.pop(0)
        scores += query_block.T @ candidate_block
        # With 75% of the norm remaining, about half the squared norm is processed, so partial scores are informative.
        if needs_thresholds and (
            not steps or candidate_norms.sum() <= 0.75 * candidates.remaining[0].sum()
        ):
            thresholds = np.maximum(
                thresholds, _estimate_score_thresholds(scores, steps, k, stats)
            )
            needs_thresholds = False
        cutoffs = thresholds - 1e-9 * np.abs(thresholds)
        sample_mask = (
            scores[:, :_SAMPLED_CANDIDATES]
            + np.outer(query_norms, candidate_norms[:_SAMPLED_CANDIDATES])
            >= cutoffs[:, None]
        )
        stats["products"] += len(candidate_block) * scores.size + sample_mask.size
        if np.count_nonzero(sample_mask) < _COMPACTION_THRESHOLD * sample_mask.size:
            break

    active_mask = scores + np.outer(query_norms, candidate_norms) >= cutoffs[:, None]
    stats["products"] += active_mask.size
    (query_idx, candidate_idx), scores = np.nonzero(active_mask), scores[active_mask]
    for query_block, candidate_block, query_norms, candidate_norms in steps:
        scores += np.einsum(
            "dp,dp->p",
            query_block.take(query_idx, 1),
            candidate_block.take(candidate_idx, 1),
        )
        stats["products"] += (len(candidate_block) + 1) * len(scores)
        active_mask = (
            scores + query_norms[query_idx] * candidate_norms[candidate_idx]
            >= cutoffs[query_idx]
        )
        query_idx, candidate_idx, scores = (
            query_idx[active_mask],
            candidate_idx[active_mask],
            scores[active_mask],
        )
    if not (queries.is_whole and candidates.is_whole):
        # Recompute float sums in a fixed order, so equal vectors get equal scores regardless of when compaction ran.
        products = [
            q_block[:, query_idx] * c_block[:, candidate_idx]
            for q_block, c_block in zip(queries.blocks, candidates.blocks)
        ]
        scores = np.cumsum(
            np.vstack(
                [queries.start[query_idx] + candidates.start[candidate_idx], *products]
            ),
            axis=0,
        )[-1]
        stats["products"] += sum(block.size for block in products)
    return query_idx, candidate_idx, scores


def _select_top_candidates(
    queries: _Columns,
    candidates: _Columns,
    thresholds: np.ndarray,
    k: int,
    skip_own: bool,
    stats: Counter,
) -> tuple[np.ndarray, ...]:
    """Return each query's top ``k`` candidates that meet its threshold, tightening thresholds after each batch."""
    top_k, thresholds = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        queries.start[:0],
    ), thresholds.copy()
    for offset in range(0, len(candidates.ids), _CANDIDATES_PER_BATCH):
        batch = candidates.part(slice(offset, offset + _CANDIDATES_PER_BATCH))
        query_idx, candidate_idx, scores = find_pairs_above_threshold(
            queries, batch, thresholds, k + skip_own, stats
        )
        vec_ids = candidates.ids[offset + candidate_idx]
        eligible = vec_ids != queries.ids[query_idx] if skip_own else slice(None)
        query_idx, vec_ids, scores = (
            np.concatenate([old, new[eligible]])
            for old, new in zip(top_k, (query_idx, vec_ids, scores))
        )

        order = np.lexsort([vec_ids, -scores, query_idx])
        _, group_offsets = runs(query_idx[order])
        top_idx = order[
            concat_ranges(group_offsets[:-1], np.minimum(np.diff(group_offsets), k))
        ]
        kth_idx = order[group_offsets[:-1][np.diff(group_offsets) >= k] + k - 1]
        top_k = query_idx[top_idx], vec_ids[top_idx], scores[top_idx]
        thresholds[query_idx[kth_idx]] = np.maximum(
            thresholds[query_idx[kth_idx]], scores[kth_idx]
        )
    return queries.ids[top_k[0]], *top_k[1:]


def _to_dimension_major(vectors: pa.ListArray, euclidean: bool) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per dimension.

    For integer vectors, sort dimensions by descending sum of squares and use the fastest dtype that keeps scores exact.
    """
    lengths = vectors.value_lengths().to_numpy()
    flat_values = vectors.flatten().to_numpy()
    values = np.zeros((len(vectors), lengths.max()), flat_values.dtype)
    values[np.arange(values.shape[1]) < lengths[:, None]] = flat_values
    squares = np.square(values, dtype=np.float64)
    if flat_values.dtype.kind == "f":
        # Preserve dimension order for doubles, so sums round identically in every tile.
        return np.ascontiguousarray(values.T)
    max_score = squares.sum(axis=1).max() * (4 if euclidean else 1)
    if max_score * (1 + 1e-9) >= 2**63:
        raise OverflowError(
            "The scores of these whole numbers may not fit a bigint; scale them down or use doubles"
        )
    return values.T[np.argsort(-squares.sum(axis=0))].astype(
        np.int64 if max_score >= 2**53 else np.float64
    )


def _search_tile(
    tile: pa.Table, k: int, euclidean: bool, skip_own: bool, stats: Counter
) -> pa.Table:
    values = _to_dimension_major(tile["vector"].combine_chunks(), euclidean)
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    # Negative squared distance expands to 2 * dot(q, c) - |q|^2 - |c|^2.
    initial_scores = (
        -np.square(values).sum(axis=0)
        if euclidean
        else np.zeros(len(ids), values.dtype)
    )
    queries = _Columns.of(
        ids[is_query],
        values.compress(is_query, 1) * (2 if euclidean else 1),
        initial_scores[is_query],
    )
    candidates = _Columns.of(
        ids[~is_query], values.compress(~is_query, 1), initial_scores[~is_query]
    )

    thresholds = tile["floor"].fill_null(-math.inf).to_numpy()[is_query]
    query_slices = [
        slice(offset, offset + _QUERIES_PER_BATCH)
        for offset in range(0, max(len(queries.ids), 1), _QUERIES_PER_BATCH)
    ]
    results = [
        _select_top_candidates(
            queries.part(span), candidates, thresholds[span], k, skip_own, stats
        )
        for span in query_slices
    ]
    query_ids, vec_ids, scores = map(np.concatenate, zip(*results))
    if pa.types.is_integer(tile["vector"].type.value_type):
        scores = scores.astype(np.int64)
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


def filter_finite_vectors(vectors_df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping rows where either is null or a component is null, infinite or NaN."""
    is_finite = "forall(embedding, x -> coalesce(abs(CAST(x AS DOUBLE)) < double('Infinity'), false))"
    return vectors_df.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite}"
    )


def find_nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    metric: Literal["inner_product", "euclidean"] = "inner_product",
    skip_own: bool = False,
    block_values: int = BLOCK_VALUES,
    multiplications: Accumulator[int] | None = None,
) -> DataFrame:
    """Return up to ``k`` nearest candidates per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner product or the
    negative squared Euclidean distance. Integer vectors are scored exactly, and the job fails if a score could overflow
    a bigint. Ties are broken by ascending ``vec_id``. ``skip_own`` excludes self-matches (candidates with the query's
    id). Each block holds about ``block_values`` components, or a few very long vectors: larger blocks use more memory
    per task but reduce vector replication. The optional ``multiplications`` accumulator counts the multiplications
    performed, including those used to compute bounds.

    Rows rejected by ``filter_finite_vectors`` are ignored. Shorter vectors are zero-padded. Rows are deduplicated by
    id, keeping the lexicographically smallest vector. If either input is empty, the result is empty.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "The count must be at least 1, and the metric inner_product or euclidean"
        )
    valid_dfs = [
        filter_finite_vectors(queries_df),
        filter_finite_vectors(candidates_df),
    ]
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in valid_dfs
    )
    element_type = "bigint" if is_integral else "double"
    min_vector = F.min(col("embedding").cast(f"array<{element_type}>")).alias("vector")
    unique_queries_df, unique_candidates_df = (
        materialize(df.groupBy(expr("BIGINT(vec_id) AS id")).agg(min_vector))
        for df in valid_dfs
    )
    sizes = [
        df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
        for df in (unique_queries_df, unique_candidates_df)
    ]
    num_query_blocks, num_candidate_blocks = (
        math.ceil(size / block_values) for size in sizes
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        neighbours = _search_tile(
            tile, k, metric == "euclidean", skip_own, stats := Counter()
        )
        if multiplications:
            multiplications.add(stats["products"])
        return neighbours

    def search_blocks(
        seeded_queries_df: DataFrame, first_block: int, num_blocks: int
    ) -> DataFrame:
        """Search all query blocks against ``num_blocks`` candidate blocks, starting at ``first_block``."""
        row_offset = f"pmod(xxhash64(id), {num_query_blocks}) * {num_blocks}"
        column_index = f"(pmod(xxhash64(id), {num_candidate_blocks}) - {first_block})"
        query_tiles_expr = (
            f"explode(sequence({row_offset}, {row_offset} + {num_blocks - 1})) AS tile"
        )
        candidate_tiles_expr = f"explode(sequence({column_index}, {num_query_blocks * num_blocks - 1}, {num_blocks})) AS tile"
        block_candidates_df = unique_candidates_df.filter(
            f"{column_index} BETWEEN 0 AND {num_blocks - 1}"
        )
        tiles_df = union_by_name(
            [
                seeded_queries_df.selectExpr("*", "true AS is_query", query_tiles_expr),
                block_candidates_df.selectExpr(
                    "*", "false AS is_query", candidate_tiles_expr
                ),
            ]
        )
        # Partition explicitly by tile id: AQE sizes partitions by bytes, which greatly underestimates a tile's cost.
        num_tasks = min(num_query_blocks * num_blocks, _MAX_TASKS)
        partitioned_df = tiles_df.withColumn(
            "task", (col("tile") % num_tasks).cast("int")
        ).repartitionById(num_tasks, "task")
        return partitioned_df.groupBy("task", "tile").applyInArrow(
            process_tile, f"query_id bigint, vec_id bigint, score {element_type}"
        )

    neighbours_df = search_blocks(
        unique_queries_df.withColumn("floor", lit(None).cast("double")), 0, 1
    )
    if num_candidate_blocks > 1:
        neighbours_df = materialize(neighbours_df)
        threshold = when(count("*") >= k, F.min("score").cast("double")).alias("floor")
        thresholds_df = neighbours_df.groupBy(col("query_id").alias("id")).agg(
            threshold
        )
        neighbours_df = neighbours_df.union(
            search_blocks(
                unique_queries_df.join(thresholds_df, "id", "left"),
                1,
                num_candidate_blocks - 1,
            )
        )
    ranked_df = get_top_rows_per_group(
        neighbours_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", col("rank").cast("int"), "vec_id", "score")

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into a connected node that is earlier in hash order, then rewrites the edges between
the merged nodes. The graph shrinks by a constant factor per iteration, regardless of its diameter.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, min_by

from tallyworks.operators.joins import lookup_join
from tallyworks.session import register_module_by_value
from tallyworks.sources.scratch import materialize

EDGES_PER_CHUNK = 1_000_000

register_module_by_value(__name__)


def _find_local_leaders(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in a chunk of edges to the lowest-hash node reachable within that chunk."""
    endpoints = pd.DataFrame(
        {
            "node": pd.concat([edges.a, edges.b]),
            "turn": pd.concat([edges.a_turn, edges.b_turn]),
        }
    )
    nodes = endpoints.drop_duplicates("node").sort_values("turn")
    node_index = pd.Index(nodes.node)
    a = node_index.get_indexer(edges.a)
    b = node_index.get_indexer(edges.b)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame(
        {
            "node": nodes.node.values,
            "leader": nodes.node.values[root],
            "turn": nodes.turn.values[root],
        }
    )


def _find_leaders(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Find the leader each node merges into. Following edges transitively within a chunk saves many iterations."""

    def find_partition_leaders(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        chunk: list[pd.DataFrame] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield _find_local_leaders(pd.concat(chunk))
                chunk = []
        if chunk:
            yield _find_local_leaders(pd.concat(chunk))

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS a_turn", f"xxhash64({seed}, b) AS b_turn"
        )
        .mapInPandas(
            find_partition_leaders, f"node {node_type}, leader {node_type}, turn bigint"
        )
        .groupBy("node")
        .agg(min_by("leader", "turn").alias("leader"))
    )


def _replace_with_leaders(df: DataFrame, leaders: DataFrame, *cols: str) -> DataFrame:
    """Replace the nodes in ``cols`` with their leaders, leaving nodes without a leader unchanged."""
    remapped = df
    for name in cols:
        joined = lookup_join(
            remapped, leaders.toDF(name, "_leader"), name, "left", keys_from=df
        )
        remapped = joined.withColumn(name, coalesce("_leader", name)).select(df.columns)
    return remapped


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def find_component_leaders(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each non-isolated ``node`` to a ``leader``, the representative node of its connected component.

    ``edges`` is an undirected edge list with two non-null node columns.
    """
    remaining_edges = _deduplicate_edges(edges.toDF("a", "b"))
    leader_maps: list[DataFrame] = []
    while num_chunks := math.ceil(remaining_edges.count() / chunk_size):
        leader_maps.append(
            materialize(
                _find_leaders(
                    remaining_edges.coalesce(num_chunks), len(leader_maps), chunk_size
                )
            )
        )
        if num_chunks == 1:
            break
        remaining_edges = _deduplicate_edges(
            _replace_with_leaders(remaining_edges, leader_maps[-1], "a", "b")
        )

    # Resolve the mappings in reverse order, so each join is only as large as the graph was at that iteration.
    members = (
        leader_maps.pop() if leader_maps else remaining_edges.toDF("node", "leader")
    )
    while leader_maps:
        members = materialize(
            _replace_with_leaders(leader_maps.pop(), members, "leader")
        )
    return members


def assign_component_ids(members: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``group_id`` (the smallest node with the same ``leader``) and a ``group_size``."""
    groups = members.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, "leader").select(
        "node", "group_id", "group_size"
    )


def find_connected_components(
    nodes: DataFrame, edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign each node a ``group_id`` (the smallest node in its connected component) and a ``group_size``.

    ``nodes`` has one column of distinct, non-null values; ``edges`` is a two-column undirected edge list over them.
    """
    grouped = nodes.toDF("node").join(
        assign_component_ids(find_component_leaders(edges, chunk_size)), "node", "left"
    )
    with_singletons = grouped.selectExpr(
        "node", "nvl(group_id, node)", "nvl(group_size, 1)"
    )
    return with_singletons.toDF(nodes.columns[0], "group_id", "group_size")

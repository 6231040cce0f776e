"""Build a Merkle manifest for a dataset: a root hash that commits to every row, and an inclusion proof per row.

The base-``arity`` digits of a leaf's rank encode its path in the tree. Within a block of leaves, grouping by all but
the last digit produces the next level's nodes, with their children nested in a struct. Exploding that struct yields
the proofs for the whole block, so no joins between levels are needed. Block hashes form the leaves of the next tier,
and their proofs are propagated back down as one extra row per block. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from tallyworks.functions.names import column
from tallyworks.operators.joins import union_by_name
from tallyworks.operators.ordering import with_running_sums
from tallyworks.sources.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One step per level, from leaf to root, holding the sibling hashes to the left and right of the path.
PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout. Nodes have up to ``arity`` children; ``block_levels`` bounds task memory without changing hashes."""

    arity: int = 8
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A tree needs an arity of 2 or more, and a block at least one level"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels


def _hash_parts(parts: Column) -> Column:
    return sha2(array_join(parts, ""), 256)


def hash_leaf(*values: Column) -> Column:
    """Return the SHA-256 of the values, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    encoded = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf hash and its proof. It matches the manifest root only if both are authentic."""
    leaf_hash = col(leaf) if isinstance(leaf, str) else leaf
    return aggregate(
        proof,
        leaf_hash,
        lambda acc, step: _hash_parts(
            concat(step["before"], array(acc), step["after"])
        ),
    )


def hash_proof(proof: Column | str) -> Column:
    """Hash all siblings in a proof into one digest, level by level and left to right."""
    return _hash_parts(
        flatten(transform(proof, lambda step: concat(step["before"], step["after"])))
    )


def _rank_nodes(
    nodes: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the nodes with their zero-based ``rank`` per ``tree`` and its ``size``, plus the maximum tree size."""
    numbered = with_running_sums(nodes, order, {"place": lit(1)}, within=["tree"])
    ranked = materialize(
        numbered.selectExpr(
            "tree", "place_total AS size", "place - 1 AS rank", "hash", "cargo"
        )
    )
    return ranked, ranked.agg(F.max("size")).first()[0] or 0


def _build_block_subtrees(
    nodes: DataFrame, shape: TreeShape, block_proofs: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``block`` with its subtree nested in ``node``, using a single shuffle for all levels."""
    digit_cols = [f"digit_{level}" for level in range(shape.block_levels)]
    df = nodes.selectExpr(
        "tree",
        "size",
        f"rank DIV {shape.block_size} AS block",
        *(
            f"rank DIV {shape.arity**level} % {shape.arity} AS {digit_col}"
            for level, digit_col in enumerate(digit_cols)
        ),
        (
            "struct(hash) AS node"
            if block_proofs is None
            else "struct(hash, rank, cargo) AS node"
        ),
    )
    passthrough_aggs = [F.max("size").alias("size")]
    if block_proofs is not None:
        df = union_by_name(
            [
                df,
                block_proofs.selectExpr(
                    "tree", "rank AS block", "struct(proof, subroot, root) AS above"
                ),
            ]
        )
        passthrough_aggs.append(any_value("above", True).alias("above"))

    df = df.repartition("tree", "block")
    for level, digit_col in enumerate(digit_cols):
        children = expr(
            f"sort_array(collect_list(struct({digit_col}, node)) FILTER (WHERE {digit_col} IS NOT NULL)).node"
        )
        # Once a tree is reduced to a single node, its hash passes through the remaining levels unchanged.
        child_hashes = col("children.hash")
        parent_hash = when(
            col("size") > shape.arity**level, _hash_parts(child_hashes)
        ).otherwise(get(child_hashes, 0))
        df = (
            df.groupBy("tree", "block", *reversed(digit_cols[level + 1 :]))
            .agg(children.alias("children"), *passthrough_aggs)
            .withColumn("node", struct(parent_hash.alias("hash"), "children"))
        )
    return df


def _explode_block_proofs(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """Explode nested blocks into one row per leaf, prepending the in-block proof steps to the block's own proof."""
    df = blocks.select("tree", "size", "node", "above.*")
    child_hashes = col("node.children.hash")

    def with_siblings(child: Column, index: Column) -> Column:
        before = F.slice(child_hashes, 1, index)
        after = F.slice(child_hashes, index + 2, shape.arity)
        return struct(
            child.alias("child"),
            struct(before.alias("before"), after.alias("after")).alias("step"),
        )

    for level in reversed(range(shape.block_levels)):
        df = df.select(
            "*", inline(transform("node.children", with_siblings))
        ).selectExpr(
            "tree",
            "size",
            "child AS node",
            f"IF(size > {shape.arity**level}, array_prepend(proof, step), proof) AS proof",
            "subroot",
            "root",
        )
    return df.select("tree", "node.*", "proof", "subroot", "root")


def _build_next_tier(
    nodes: DataFrame, max_tree_size: int, shape: TreeShape
) -> tuple[DataFrame, int]:
    """Reduce ranked nodes to ranked block roots, and return them with the new tier's maximum tree size."""
    block_roots = _build_block_subtrees(nodes, shape).selectExpr(
        "tree",
        f"(size - 1) DIV {shape.block_size} + 1 AS size",
        "block AS rank",
        "node.hash",
        "0 AS cargo",
    )
    return materialize(block_roots), -(-max_tree_size // shape.block_size)


def _rank_subroots(subroots: DataFrame) -> tuple[DataFrame, int]:
    return _rank_nodes(
        subroots.selectExpr("0 AS tree", "hash", "tree AS cargo"), ["cargo"]
    )


def _roots(nodes: DataFrame, max_tree_size: int, shape: TreeShape) -> DataFrame:
    """Compute the root ``hash`` of each ``tree`` of ranked nodes without building proofs."""
    block_roots, max_blocks = _build_next_tier(nodes, max_tree_size, shape)
    return _roots(block_roots, max_blocks, shape) if max_blocks > 1 else block_roots


def _attach_proofs(
    nodes: DataFrame,
    max_tree_size: int,
    shape: TreeShape,
    attach_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to ranked nodes. ``attach_root_proofs`` adds them to the tree roots."""
    block_roots, max_blocks = _build_next_tier(nodes, max_tree_size, shape)
    block_proofs = (
        _attach_proofs(block_roots, max_blocks, shape, attach_root_proofs)
        if max_blocks > 1
        else attach_root_proofs(block_roots)
    )
    return _explode_block_proofs(
        _build_block_subtrees(nodes, shape, block_proofs), shape
    )


def build_manifest(
    df: DataFrame,
    key: str = "doc_id",
    group: str = "lang",
    fields: Sequence[str] = DOCUMENT_FIELDS,
    carry: Mapping[str, Column] | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each row's ``key``, ``group``, ``position`` in the group, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Leaves are computed by applying ``hash_leaf`` to ``fields``. Each group gets a tree over its leaves, sorted by key:
    every ``arity`` consecutive hex digests, including a shorter final run, are hashed into a parent until one node
    remains. These subroots, sorted by group, are combined into the root in the same way. Columns in ``carry`` are
    passed through without being hashed.

    Null keys and the null group sort first. Ties on key are broken by leaf hash, and duplicate rows get separate
    leaves. Null and empty text hash differently. Texts of any length are hashed in full and read only once. Other
    columns are ignored regardless of name. Empty input gives no rows and therefore no root.
    """
    carry = carry or {}
    passthrough_cols = [value.alias(f"_{i}") for i, value in enumerate(carry.values())]
    leaves = df.select(
        struct(column(group).alias("name")).alias("tree"),
        hash_leaf(*map(column, fields)).alias("hash"),
        struct(column(key).alias("key"), *passthrough_cols).alias("cargo"),
        # Duplicate rows are interchangeable, but a unique tiebreaker lets them be ranked across multiple tasks.
        monotonically_increasing_id().alias("copy"),
    )

    def attach_empty_proof(roots: DataFrame) -> DataFrame:
        return roots.selectExpr(
            "tree",
            "rank",
            f"CAST(array() AS {PROOF_TYPE}) AS proof",
            "hash AS subroot",
            "hash AS root",
        )

    def attach_subroot_proofs(subroots: DataFrame) -> DataFrame:
        subroot_proofs = _attach_proofs(
            *_rank_subroots(subroots), shape, attach_empty_proof
        )
        return subroot_proofs.selectExpr(
            "cargo AS tree", "0L AS rank", "proof", "hash AS subroot", "root"
        )

    leaf_proofs = _attach_proofs(
        *_rank_nodes(materialize(leaves), [col("cargo.key"), "hash", "copy"]),
        shape,
        attach_subroot_proofs,
    )
    return leaf_proofs.select(
        col("cargo.key").alias(key),
        col("tree.name").alias(group),
        col("rank").alias("position"),
        col("hash").alias("leaf"),
        "subroot",
        "root",
        "proof",
        *(col(f"cargo._{i}").alias(name) for i, name in enumerate(carry)),
    )


def recompute_root(
    manifest: DataFrame,
    key: str = "doc_id",
    group: str = "lang",
    shape: TreeShape = TreeShape(),
) -> str | None:
    """Recompute the root from a stored manifest's leaves without reading proofs. Return None if it is empty.

    An inclusion proof shows that a row belongs to the dataset, but not that the dataset is complete. The recomputed
    root matches the published root only if no entry was dropped, added, duplicated or moved within the tree.
    """
    tree = struct(column(group).alias("name"))
    tiebreaker = monotonically_increasing_id()
    leaves = manifest.select(tree, "leaf", column(key), tiebreaker).toDF(
        "tree", "hash", "cargo", "copy"
    )
    subroots = _roots(
        *_rank_nodes(materialize(leaves), ["cargo", "hash", "copy"]), shape
    )
    root_row = _roots(*_rank_subroots(subroots), shape).first()
    return root_row and root_row["hash"]


def audit_dataset(
    df: DataFrame,
    manifest: DataFrame,
    root: str,
    key: str = "doc_id",
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Verify a copy of a dataset against its stored manifest, trusting only the published ``root``.

    Each key in either input gets a ``status``: ``intact``, ``altered``, ``missing`` from the copy, ``unlisted`` in the
    manifest, or ``forged`` if its proof fails verification against the root. Rows with the same key, including null,
    are checked together, and their counts must match the manifest. If both inputs are empty, the result is empty.

    A row dropped from both inputs, or duplicated in both, is not detected. Use ``recompute_root`` to check for that.
    """
    is_forged = ~compute_root_from_proof("leaf", "proof").eqNullSafe(root)
    leaf_dfs = [
        df.select(
            column(key).alias("key"),
            hash_leaf(*map(column, fields)).alias("leaf"),
            lit(1).alias("found"),
        ),
        manifest.select(
            column(key).alias("key"),
            "leaf",
            lit(1).alias("listed"),
            is_forged.alias("forged"),
        ),
    ]
    aggregations = [
        count("found").alias("found"),
        count("listed").alias("listed"),
        F.max("forged").alias("forged"),
    ]
    status_expr = """
        CASE WHEN bool_or(forged) THEN 'forged'
             WHEN sum(listed) = 0 THEN 'unlisted'
             WHEN sum(found) = 0 THEN 'missing'
             WHEN bool_or(found <> listed) THEN 'altered'
             ELSE 'intact'
        END AS status"""
    leaf_counts = union_by_name(leaf_dfs).groupBy("key", "leaf").agg(*aggregations)
    return leaf_counts.groupBy(col("key").alias(key)).agg(expr(status_expr))

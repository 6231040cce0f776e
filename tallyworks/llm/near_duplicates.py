"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

Documents with an identical signature band share a *bucket*. Two documents in a bucket are connected by an edge if their
exact weighted Jaccard similarity meets the threshold. The resulting duplicate classes match those from verifying every
pair in every bucket, without enumerating all pairs:

1. Collapse exact duplicates into one document.
2. Compare each document with the hub (representative) of each of its buckets. This connects a cluster of any size in
   linear time.
3. In buckets that still contain multiple classes, compare the documents outside the largest class (flagged ``stray``)
   with all other members. Comparisons run in size-bounded tiles that return only the edges that merge classes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    octet_length,
    struct,
)

from tallyworks.llm.shingles import build_shingle_profiles
from tallyworks.llm.weighted_minhash import (
    WeightedSets,
    compute_band_keys,
    compute_weighted_jaccard,
    find_spanning_edges,
)
from tallyworks.operators.components import find_component_leaders, assign_component_ids
from tallyworks.operators.joins import (
    join_many_to_many,
    lookup_join,
    get_shuffle_partitions,
)
from tallyworks.session import temporary_settings
from tallyworks.sources.scratch import materialize

_SPARK_CONF = {
    # Each step is materialized, so its shuffle files can be deleted immediately without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches sent to Python are copied several times off-heap, and no step benefits from large batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}

# Per-document overhead in a tile, excluding shingles. This also caps the number of documents per tile.
_DOCUMENT_BYTES = 8192


@dataclass(frozen=True)
class DuplicatePolicy:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    Shingles that occur in a fraction of documents well below ``idf_smoothing`` get roughly equal weights; only more
    frequent ones, such as boilerplate, are downweighted. A value of 0 gives standard IDF, which fragments large
    clusters of near duplicates: their shared shingles get low weights and their distinguishing shingles high weights.

    With 25 bands of 5 samples, the false negative rate is 1 in 20,000 at a similarity of 0.8, and 1 in two million at
    0.85. ``tile_bytes`` limits the size of each side of a tile and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    idf_smoothing: float = 0.01
    bands: int = 25
    band_size: int = 5
    tile_bytes: int = 4 << 20

    @property
    def least_similarity(self) -> float:
        """The similarity threshold minus a tolerance for floating-point summation error."""
        return self.threshold - 1e-12


def _compute_signatures(profiles: DataFrame, policy: DuplicatePolicy) -> DataFrame:
    """Deduplicate by ``digest`` and return each remaining document with its profile and LSH ``buckets``."""

    @arrow_udf("array<bigint>")
    def compute_buckets(profile: pa.Array, doc_id: pa.Array) -> pa.Array:
        band_keys = compute_band_keys(
            WeightedSets.of(profile), doc_id.to_numpy(), policy.bands, policy.band_size
        )
        return pa.ListArray.from_arrays(
            np.arange(len(band_keys) + 1) * policy.bands, band_keys.ravel()
        )

    profile_aggs = [
        first(name).alias(name)
        for name in ("shingles", "weights", "own_weight", "mean_weight")
    ]
    return (
        profiles.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *profile_aggs)
        .select(
            "doc_id",
            "digest",
            "mean_weight",
            (octet_length("shingles").cast("bigint") * 2 + _DOCUMENT_BYTES).alias(
                "bytes"
            ),
            struct("shingles", "weights", "own_weight").alias("profile"),
        )
        .withColumn("buckets", compute_buckets("profile", "doc_id"))
    )


def _get_bucket_members(signed: DataFrame) -> DataFrame:
    """Return each bucket's non-hub members. The ``hub`` has the most common shingles and is often the original."""
    entries = signed.select(
        "doc_id", "mean_weight", "bytes", explode("buckets").alias("bucket")
    )
    hubs = (
        entries.groupBy("bucket")
        .agg(
            F.min(struct("mean_weight", "doc_id"))["doc_id"].alias("hub"),
            count("*").alias("members"),
        )
        .filter("members > 1")
    )
    return lookup_join(entries.drop("mean_weight"), hubs, "bucket").filter(
        "doc_id <> hub"
    )


def _find_hub_edges(
    members: DataFrame, signed: DataFrame, policy: DuplicatePolicy
) -> DataFrame:
    @arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            compute_weighted_jaccard(WeightedSets.of(left), WeightedSets.of(right))
        )

    candidate_pairs = materialize(members.select("doc_id", "hub").distinct())
    with_doc_profile = candidate_pairs.join(
        signed.select("doc_id", "profile"), "doc_id"
    )
    with_both_profiles = lookup_join(
        with_doc_profile,
        signed.selectExpr("doc_id AS hub", "profile AS hub_profile"),
        "hub",
        keys_from=candidate_pairs,
    )
    return with_both_profiles.filter(
        compute_similarity("profile", "hub_profile") >= policy.least_similarity
    ).select("doc_id", "hub")


def _find_unresolved_members(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple classes, flagging those outside the largest class as ``stray``."""
    labeled_members = (
        members.filter("members > 2")
        .join(leaders.toDF("doc_id", "class_id"), "doc_id", "left")
        .withColumn("class_id", coalesce("class_id", "doc_id"))
    )
    multi_class_buckets = (
        labeled_members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "class_id"))["class_id"].alias("largest"),
            count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    return lookup_join(
        labeled_members, multi_class_buckets, "bucket", keys_from=members
    ).selectExpr(
        "bucket",
        "hub",
        "members",
        "doc_id",
        "bytes",
        "class_id",
        "class_id <> largest AS stray",
    )


def _assign_chunks(unsettled: DataFrame, tile_bytes: int) -> DataFrame:
    """Partition documents into size-bounded chunks, co-locating those likely to share comparison candidates."""
    doc_groups = materialize(
        unsettled.groupBy("doc_id")
        .agg(
            F.max(struct("members", "hub", "stray")).alias("largest"),
            F.max("bytes").alias("bytes"),
        )
        .selectExpr("doc_id", "bytes", "xxhash64(largest.hub, largest.stray) AS home")
    )
    chunk_counts = doc_groups.groupBy("home").agg(
        ceil(F.sum("bytes") / tile_bytes).alias("parts")
    )
    chunks = lookup_join(doc_groups, chunk_counts, "home").selectExpr(
        "doc_id", "xxhash64(home, pmod(xxhash64(doc_id), parts)) AS chunk"
    )
    return unsettled.join(chunks, "doc_id").select(
        "bucket", "doc_id", "class_id", "stray", "chunk"
    )


def _stray_links(
    unsettled: DataFrame, signed: DataFrame, policy: DuplicatePolicy
) -> DataFrame:
    """Find edges between classes, replicating each document only to the tiles (chunk pairs) where it has candidates."""
    chunked = materialize(_assign_chunks(unsettled, policy.tile_bytes))
    # Every document probes the chunks with a `stray` member of its bucket. Only `stray` members also probe the rest.
    probes = chunked.select(
        "*", expr("explode(IF(stray, array(true, false), array(true))) AS seeks")
    ).selectExpr("doc_id", "class_id", "chunk", "xxhash64(bucket, seeks) AS sought")
    chunk_lookup = chunked.selectExpr(
        "xxhash64(bucket, stray) AS offered", "chunk AS other"
    ).distinct()
    tile_assignments = (
        join_many_to_many(probes, chunk_lookup, "sought", "offered")
        .selectExpr(
            "doc_id",
            "class_id",
            "chunk > other AS side",
            "xxhash64(sort_array(array(chunk, other))) AS tile",
        )
        .distinct()
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        weighted_sets = WeightedSets.of(tile["profile"].combine_chunks())
        band_keys = (
            tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        class_ids = tile["class_id"].to_numpy()
        sides = tile["side"].to_numpy()
        edges = np.array(
            find_spanning_edges(
                weighted_sets, band_keys, class_ids, sides, policy.least_similarity
            ),
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"doc_id": edges[:, 0], "other": edges[:, 1]})

    tiles = tile_assignments.join(
        signed.select("doc_id", "profile", "buckets"), "doc_id"
    )
    repartitioned = tiles.repartition(get_shuffle_partitions(tiles), "tile")
    return repartitioned.groupBy("tile").applyInArrow(
        find_tile_edges, "doc_id bigint, other bigint"
    )


def _cluster_duplicates(documents: DataFrame, policy: DuplicatePolicy) -> DataFrame:
    """Return the class ID and class size of each document that has a duplicate."""
    with temporary_settings(documents.sparkSession, _SPARK_CONF):
        # Documents with unique shingles are not exact duplicates, even if all their other shingles match.
        digest = expr(
            "unhex(sha2(concat(shingles, weights, binary(IF(own_weight > 0, string(doc_id), ''))), 224))"
        )
        weighted_profiles = build_shingle_profiles(
            documents,
            policy.shingle_words,
            policy.idf_smoothing,
            policy.least_similarity,
        )
        profiles = materialize(weighted_profiles.withColumn("digest", digest))
        signatures = materialize(_compute_signatures(profiles, policy))
        members = materialize(_get_bucket_members(signatures))

        digest_matches = lookup_join(
            profiles.select("doc_id", "digest"),
            signatures.selectExpr("digest", "doc_id AS other"),
            "digest",
        )
        exact_duplicate_edges = digest_matches.filter("doc_id <> other").select(
            "doc_id", "other"
        )
        leaders = find_component_leaders(
            exact_duplicate_edges.union(_find_hub_edges(members, signatures, policy))
        )

        if not (
            unresolved := materialize(_find_unresolved_members(members, leaders))
        ).isEmpty():
            leaders = find_component_leaders(
                leaders.union(_stray_links(unresolved, signatures, policy))
            )
        return assign_component_ids(leaders).toDF("doc_id", "class_id", "class_size")


def assign_duplicate_classes(
    documents: DataFrame, policy: DuplicatePolicy = DuplicatePolicy()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` (the smallest ID in its class) and ``class_size``.

    Case, punctuation and whitespace in ``text`` are ignored; see ``shingles.build_shingle_profiles`` for the weighting.
    Null text is treated as empty. A text shorter than one shingle matches only texts with the same words, and a text
    with no words matches only identical text. Rows with a null ID are dropped. Rows that share an ID are treated as one
    document, linked to the near duplicates of any of them. Other columns are ignored, and empty input gives empty
    output.
    """
    valid_docs = documents.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    classes = (
        valid_docs.select("doc_id")
        .distinct()
        .join(_cluster_duplicates(valid_docs, policy), "doc_id", "left")
    )
    return classes.selectExpr(
        "doc_id",
        "nvl(class_id, doc_id) AS class_id",
        "nvl(class_size, 1) AS class_size",
    )


def drop_duplicates(
    documents: DataFrame, policy: DuplicatePolicy = DuplicatePolicy()
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest ``doc_id`` in each class and preserving all columns.

    Rows with a null ID are clustered under a large surrogate ID hashed from their text. If several rows share a
    retained ID, one row per distinct text is kept. Null text is treated as empty, and empty input gives empty output.
    """
    effective_id = expr(
        "coalesce(CAST(doc_id AS BIGINT), shiftrightunsigned(xxhash64(text), 2) + shiftleft(1L, 62))"
    )
    keyed_docs = documents.select(
        effective_id.alias("doc_id"), "text", struct("*").alias("row")
    )
    ids_to_drop = (
        _cluster_duplicates(keyed_docs.select("doc_id", "text"), policy)
        .filter("doc_id <> class_id")
        .select("doc_id")
    )
    # Compare only rows with non-unique IDs, so this step shuffles no text when all IDs are unique.
    non_unique_ids = (
        keyed_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    id_flags = ids_to_drop.withColumn("surplus", lit(True)).union(
        non_unique_ids.withColumn("surplus", lit(False))
    )
    flagged_ids = materialize(
        id_flags.groupBy("doc_id").agg(F.max("surplus").alias("surplus"))
    )

    deduplicated = lookup_join(
        keyed_docs.drop("text"), flagged_ids, "doc_id", "anti"
    ).select("row")
    if not (retained_non_unique_ids := flagged_ids.filter("NOT surplus")).isEmpty():
        distinct_versions = (
            lookup_join(keyed_docs, retained_non_unique_ids, "doc_id", "semi")
            .fillna("", ["text"])
            .dropDuplicates(["doc_id", "text"])
        )
        deduplicated = deduplicated.union(distinct_versions.select("row"))
    return deduplicated.select("row.*")

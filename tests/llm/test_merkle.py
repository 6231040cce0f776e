"""Tests for the Merkle manifest against a pure-Python reference tree built level by level."""

import re
import zlib
from collections import defaultdict
from hashlib import sha256
from itertools import batched

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyworks.llm import queries
from tallyworks.llm.merkle import (
    DOCUMENT_FIELDS,
    TreeShape,
    audit_dataset,
    build_manifest,
    compute_root_from_proof,
    hash_proof,
    recompute_root,
)
from tests.llm.corpus import ODD_TEXTS
from tests.support import assert_same_rows, make_df, plan_of, sql_rows, tuples

DOCUMENTS = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def reference_tree(nodes, arity):
    """Return the root hash and each leaf's proof as (left siblings, right siblings) per level."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, arity))
        for i, position in enumerate(positions):
            positions[i], offset = divmod(position, arity)
            proofs[i].append(
                (
                    sibling_groups[positions[i]][:offset],
                    sibling_groups[positions[i]][offset + 1 :],
                )
            )
        nodes = list(map(digest, sibling_groups))
    return nodes[0], proofs


def reference_manifest(rows, arity=8):
    """Return a (row, subroot, root, proof) tuple for each row."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        groups[row[2]].append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [reference_tree(list(map(leaf_of, groups[lang])), arity) for lang in langs]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, subroot, root, proof + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(langs, trees, subroot_proofs)
        for row, proof in zip(groups[lang], proofs)
    ]


def siblings_digest(proof):
    return digest(sibling for left, right in proof for sibling in left + right)


def assert_matches_reference(documents_df, rows, shape=TreeShape()):
    result_df = build_manifest(documents_df, shape=shape).select(
        "doc_id",
        "lang",
        "leaf",
        "subroot",
        "root",
        hash_proof("proof"),
        compute_root_from_proof("leaf", "proof"),
        F.size("proof"),
    )
    expected = [
        (
            row[0],
            row[2],
            leaf_of(row),
            subroot,
            root,
            siblings_digest(proof),
            root,
            len(proof),
        )
        for row, subroot, root, proof in reference_manifest(rows, shape.arity)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(8, 1), TreeShape(2, 4)])
def test_matches_reference_for_boundary_group_sizes(wide_spark, shape):
    sizes = {
        None: 3,
        "": 1,
        "a": 2,
        "B": 7,
        "c": 8,
        "d": 9,
        "e": 64,
        "f": 65,
        "Ａ": 512,
        "\U0001f600": 513,
    }
    rows = [
        (i * 7 % 1009, "web", lang, 3, f"t{i}")
        for lang, size in sizes.items()
        for i in range(size)
    ]
    assert_matches_reference(make_df(wide_spark, DOCUMENTS, rows), rows, shape)


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    rows = [
        (i % 5 or None, None, "x", None, text)
        for i, text in enumerate([*ODD_TEXTS, "é" * 300_000])
    ] * 2
    conflicting_columns = dict.fromkeys(
        ["hash", "rank", "size", "tree", "leaf", "root", "proof"], lit("other")
    )
    assert_matches_reference(
        make_df(spark, DOCUMENTS, rows).withColumns(conflicting_columns), rows
    )


def test_single_leaf_is_root_and_empty_input_returns_empty_manifest(spark):
    documents_df = make_df(spark, DOCUMENTS, [row := (None,) * 5])
    assert tuples(build_manifest(documents_df), "root", "proof") == [(leaf_of(row), [])]
    assert build_manifest(documents_df.limit(0)).collect() == []


def test_audit_detects_tampering_against_stored_manifest_and_published_root(
    spark, tmp_path
):
    rows = [(doc_id, "web", "en", 1, "x") for doc_id in [*range(20), None]]
    build_manifest(make_df(spark, DOCUMENTS, rows)).write.parquet(
        str(tmp_path / "manifest")
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    # Deliberately tamper with both the dataset copy and its manifest.
    tampered_rows = [
        (1, "web", "en", 1, "y"),
        (2, "web", "en", 1, "y"),
        rows[3],
        (99, "web", "en", 1, "x"),
        *rows[3:],
    ]
    forged_manifest_df = manifest_df.withColumn(
        "leaf",
        when(col("doc_id") == 2, leaf_of(tampered_rows[1])).otherwise(col("leaf")),
    )
    statuses = dict(
        tuples(
            audit_dataset(
                make_df(spark, DOCUMENTS, tampered_rows),
                forged_manifest_df,
                manifest_df.first().root,
            )
        )
    )
    expected_failures = {
        0: "missing",
        1: "altered",
        2: "forged",
        3: "altered",
        99: "unlisted",
    }
    assert statuses == dict.fromkeys([*range(20), None], "intact") | expected_failures


def test_audit_flags_exactly_the_altered_texts_without_join(spark, small_dir):
    rows = sql_rows(f"SELECT {', '.join(DOCUMENT_FIELDS)} FROM documents", small_dir)
    expected = []
    for row, subroot, root, proof in reference_manifest(rows):
        text = row[-1]
        if text and zlib.crc32(str(row[0]).encode()) % 3 == 0:
            text = re.sub("[A-Z]+", lambda match: match[0].lower(), text)
        node = leaf_of((*row[:-1], text))
        for left, right in proof:
            node = digest([*left, node, *right])
        expected.append(
            (
                row[0],
                leaf_of(row),
                subroot,
                root,
                siblings_digest(proof),
                node,
                text == row[-1],
            )
        )
    audit_df = queries.manifest_audit(spark, small_dir)
    plan = plan_of(audit_df)
    # Expect two shuffles: one for all per-language trees and one for the tree over their subroots.
    assert "Join" not in plan and "Python" not in plan and plan.count("Exchange") == 2
    assert_same_rows(audit_df, expected)
    assert {row[-1] for row in expected} == {True, False}


def test_recomputed_root_detects_dropped_or_duplicated_manifest_entries(
    spark, tmp_path
):
    shape = TreeShape(arity=2, block_levels=2)
    fields = ["doc_id", "lang"]
    rows = [
        (None, "en"),
        (7, "en"),
        *((doc_id, ["en", "en", None, "de"][doc_id % 4]) for doc_id in range(14)),
    ]
    documents_df = make_df(spark, "doc_id bigint, lang string", rows + rows[:2])
    build_manifest(documents_df, fields=fields, shape=shape).write.parquet(
        path := str(tmp_path / "manifest")
    )
    manifest_df = spark.read.parquet(path)
    root = manifest_df.first().root
    incomplete_manifest_df = manifest_df.filter("doc_id IS DISTINCT FROM 5")

    audit_df = audit_dataset(
        documents_df.filter("doc_id IS DISTINCT FROM 5"),
        incomplete_manifest_df,
        root,
        fields=fields,
    )
    assert set(tuples(audit_df, "status")) == {("intact",)}
    assert recompute_root(manifest_df, shape=shape) == root
    assert recompute_root(incomplete_manifest_df, shape=shape) != root
    assert (
        recompute_root(manifest_df.union(manifest_df.filter("doc_id = 5")), shape=shape)
        != root
    )
    assert recompute_root(manifest_df.limit(0), shape=shape) is None

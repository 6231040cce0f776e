"""Tests for the corpus pipeline, using documents with injected data quality issues."""

import hashlib
import random
from pathlib import Path

import pytest

import corpus_pipeline
from tallyworks.sources.scratch import materialize, scratch_path
from tests.llm.corpus import apply_random_edits, random_text
from tests.support import assert_same_rows, make_df, tuples, write_parquet

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, ids string"
BENCHMARK = "item_id bigint, text string"


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    rng = random.Random(1)
    item = random_text(rng, 30)
    clean_rows = [
        (doc_id, random_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb", "cc"] * 8)
    ]
    clean_rows += [
        (None, random_text(rng, 50), "aa"),
        (30, random_text(rng, 50), None),
        (31, random_text(rng, 100_000), "aa"),
    ]
    bad_rows_by_stage = [
        [
            (40, None, "aa"),
            (41, "", None),
            (42, "12 34 !!", "bb"),
            (43, rng.randbytes(200).hex(), None),
        ],
        [
            clean_rows[0],
            (50, *clean_rows[1][1:]),
            (51, apply_random_edits(rng, clean_rows[2][1], 2), "cc"),
            (None, *clean_rows[3][1:]),
        ],
        [
            (60, f"{random_text(rng, 80)} {item}", "aa"),
            (61, f"{apply_random_edits(rng, item, 1)} {random_text(rng, 80)}", "aa"),
        ],
    ]
    write_parquet(tmp_path / "benchmark.parquet", BENCHMARK, [(1, item)])

    def get_remaining_rows(completed_stages):
        return [
            (*row, None, None, "a", "b")
            for row in sum(bad_rows_by_stage[completed_stages:], clean_rows)
        ]

    docs_df = make_df(spark, SCHEMA, get_remaining_rows(0))
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for stage_number, (_, stage) in enumerate(filter_stages, start=1):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == make_df(spark, SCHEMA, []).dtypes
        assert_same_rows(docs_df, get_remaining_rows(stage_number))
    digests = tuples(encode(spark, docs_df, str(tmp_path)), "doc_id", "decoded_sha256")
    assert_same_rows(
        digests,
        [
            (doc_id, hashlib.sha256(text.encode()).hexdigest())
            for doc_id, text, _ in clean_rows
        ],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", SCHEMA, [])
    write_parquet(tmp_path / "benchmark.parquet", BENCHMARK, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_downstream_stages_handle_null_empty_and_long_texts_in_isolation(
    spark, tmp_path
):
    rng = random.Random(2)
    write_parquet(
        tmp_path / "benchmark.parquet", BENCHMARK, [(1, random_text(rng, 30))]
    )
    texts = [None, "", " ", random_text(rng, 100_000), None]
    docs_df = make_df(
        spark,
        SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    results = {
        name: stage(spark, docs_df, str(tmp_path))
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    assert sorted(tuples(results["near_dedup"], "doc_id")) == [(0,), (2,), (3,)]
    assert_same_rows(results["decontamination"], docs_df)
    expected = [
        (bool(text), hashlib.sha256((text or "").encode()).hexdigest())
        for text in texts
    ]
    assert_same_rows(
        results["bpe_encoding"].selectExpr("n_tokens > 0", "decoded_sha256"), expected
    )


def test_run_preserves_session_config_and_cleans_up_intermediate_output(
    spark, small_dir
):
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
    original_conf = spark.conf.getAll
    existing_paths = set(scratch_dir.iterdir())
    assert not corpus_pipeline.run(spark, small_dir).isEmpty()
    assert [
        path.name.partition("-")[0]
        for path in set(scratch_dir.iterdir()) - existing_paths
    ] == ["bpe_encoding"]
    assert spark.conf.getAll == original_conf


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    input_counts = []

    def fake_stage(spark, docs_df, sf_dir):
        input_counts.append(docs_df.count())
        if len(input_counts) == 3:
            raise KeyboardInterrupt
        return docs_df.limit(input_counts[-1] // 2)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, fake_stage) for name, _ in corpus_pipeline.STAGES],
    )
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert (
        corpus_pipeline.run(spark, small_dir, str(tmp_path)).count()
        == input_counts[0] // 16
    )
    assert input_counts == [input_counts[0] // divisor for divisor in (1, 2, 4, 4, 8)]
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, medium_dir, str(tmp_path))

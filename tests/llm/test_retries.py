"""Tests that task retries and lost shuffle output do not change job results."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from tallyworks.llm import (
    lm_scoring,
    phrase_graph,
    queries,
    shingles,
    string_counts,
    texts,
    token_store,
)
from tallyworks.session import build_session
from tests.conftest import TEST_SETTINGS
from tests.support import assert_same_rows, tuples

JOBS = (
    queries.near_duplicate_classes,
    queries.language_model_scores,
    queries.token_store_round_trip,
    queries.phrase_collocations,
)


def run_jobs(spark, data_dir):
    with ThreadPoolExecutor() as pool:
        return list(
            pool.map(lambda job: tuples(job(spark.newSession(), data_dir)), JOBS)
        )


def run_with_dying_tasks(data_dir, checkpoint_dir):
    """Run the jobs with injected task failures.

    Requires a separate process because task retries can only be configured on a new SparkContext.
    """
    spark = build_session(
        "local[4,2]", TEST_SETTINGS | {"spark.checkpoint.dir": checkpoint_dir}
    )
    spark.sparkContext.setLogLevel("OFF")
    retried_blocks = spark.sparkContext.accumulator(0)
    original_blocks = texts.blocks

    def fail_on_first_attempt(*args):
        for block in original_blocks(*args):
            yield block
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("This failure is made up for the test")
            retried_blocks.add(1)

    shingles.blocks = lm_scoring.blocks = token_store.blocks = phrase_graph.blocks = (
        fail_on_first_attempt
    )
    try:
        return run_jobs(spark, data_dir), retried_blocks.value
    finally:
        spark.stop()


def test_task_retries_do_not_change_results(spark, small_dir, tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(run_with_dying_tasks, small_dir, str(tmp_path))
        expected = run_jobs(spark, small_dir)
        results, retried_blocks = future.result()
    assert retried_blocks >= len(JOBS)
    for actual_rows, expected_rows in zip(results, expected):
        assert_same_rows(actual_rows, expected_rows)


def run_before_and_after_a_loss(data_dir, folder):
    """Run two jobs before and after deleting half of their shuffle index files.

    Requires a separate process because Spark marks the executor with the missing files as lost.
    """
    settings = {"spark.sql.adaptive.enabled": "false", "spark.checkpoint.dir": folder}
    os.environ["SPARK_LOCAL_DIRS"] = folder
    spark = build_session("local[4]", TEST_SETTINGS | settings)
    spark.sparkContext.setLogLevel("OFF")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").repartition(
        4, "doc_id"
    )
    scans = spark.sparkContext.accumulator(0)

    def count_words(batch):
        scans.add(1)
        words = pc.utf8_split_whitespace(batch["text"]).flatten()
        yield pa.table({"key": words, "count": pa.repeat(1, len(words))})

    try:
        word_counts_df = string_counts.find_frequent_keys(
            docs_df, count_words, min_count=3, buckets=9, fan_out=3
        )
        result_dfs = [
            word_counts_df,
            shingles.build_shingle_profiles(docs_df, 5, 0.01, fan_out=3),
        ]
        before = list(map(tuples, result_dfs))
        initial_scans = scans.value
        for path in sorted(
            Path(folder).glob("*/*/shuffle_*.index"), key=lambda path: path.name
        )[::2]:
            path.unlink()
        return before, list(map(tuples, result_dfs)), scans.value - initial_scans
    finally:
        spark.stop()


def test_lost_shuffle_output_is_recomputed_with_same_results(small_dir, tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        before, after, repeated_scans = pool.submit(
            run_before_and_after_a_loss, small_dir, str(tmp_path)
        ).result()
    assert repeated_scans
    for actual_rows, expected_rows in zip(after, before):
        assert_same_rows(actual_rows, expected_rows)

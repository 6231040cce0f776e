"""Tests for the CLI that runs the training-data jobs."""

from tallyworks.llm import queries
from tallyworks.llm.__main__ import JOBS, main
from tests.support import assert_same_rows


def test_job_writes_result_to_parquet(spark, small_dir, tmp_path):
    assert len(JOBS) == 13
    main(["license_findings", small_dir, str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        queries.license_findings(spark, small_dir),
    )

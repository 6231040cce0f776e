"""Shared fixtures for Spark sessions and test data directories."""

from uuid import uuid4

import pytest

from tallyworks.session import build_session, derived_session
from tallyworks.sources.scratch import CHECKPOINT_SETTING
from tests.messy_tables import write_messy_tables
from tests.support import data_folder

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # Disable the optimising JIT compiler: it doesn't speed up thousands of tiny jobs and competes with them for cores.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def wide_spark(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled, to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return derived_session(spark, settings)


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a ViewFS URI for ``tmp_path`` that only Spark's Hadoop file system clients can open."""
    mount_table = f"m{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("empty"), seed=1, size=0)

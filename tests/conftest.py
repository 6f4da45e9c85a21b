"""Shared SparkSession and test data fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import awkward
from zonecast.session import CHECKPOINT_SETTING, build_session
from zonecast.sources.workspace import Workspace

# The tests run thousands of tiny jobs, so compilation rather than execution dominates the runtime.
SMALL_JOB_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.retainedExecutions": "3000",
    "spark.ui.retainedStages": "100000",
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a session in a time zone with DST to verify that results do not depend on the session time zone."""
    overrides = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", os.cpu_count(), **SMALL_JOB_SETTINGS, **overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so shuffles keep multiple partitions, as they do at scale."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)

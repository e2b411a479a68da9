"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests import awkward_tables
from tillmine.runtime.session import build_session

# The tests run thousands of tiny jobs. These settings only reduce per-job startup overhead from
# the optimizing JIT compiler, slow checkpoint file renames, and unused plan descriptions.
FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            **FAST_STARTUP_CONFIG,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """Create a session with small-table optimizations disabled to force the distributed code paths.

    It also uses a time zone far from UTC to check that results are independent of the time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.tillmine.broadcastBytes", "-1")
    session.conf.set("spark.tillmine.singleTaskBytes", "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(params=["spark", "large_scale_spark"])
def any_scale_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {
        name: table.slice(0, 0) for name, table in awkward_tables.build_tables().items()
    }
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), tables)

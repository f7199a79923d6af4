"""Shared fixtures: a local Spark session and input data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from kinolake.session import start_session
from kinolake.sources.scratch import release_scratch
from tests.awkward_inputs import generate_edge_case_tables
from tests.support import write_inputs

# Short runs on small data are dominated by startup overhead: compilation and file creation.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
_FAST_LAUNCH_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if os.uname().sysname == "Linux" else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_FAST_JVM_OPTIONS} {_FAST_LAUNCH_OPTIONS}",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic catalogue of about 4,000 titles."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small catalogue with many nulls, ties, duplicates and boundary values."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))

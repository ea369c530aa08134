"""Shared fixtures: the Spark session and the input table folders."""

from __future__ import annotations

import os

import pytest

from linemill.session import build_session
from linemill.sources.tables import SCHEMAS
from tests.awkward_tables import write_tables
from tests.support import lowered_limits

# The suite runs thousands of tiny jobs that finish before the optimising JIT compiler pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Write empty input tables, keeping the usual initial centres and search phrases."""
    input_tables = {*SCHEMAS, "embeddings"} - {"start_centres", "search_phrases"}
    return write_tables(tmp_path_factory.mktemp("empty"), empty=input_tables)


@pytest.fixture
def as_if_large(spark):
    with lowered_limits(spark):
        yield

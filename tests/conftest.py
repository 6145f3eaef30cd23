"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from popstrata.operators.lookup import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from popstrata.session import build_local_session
from popstrata.sources.inputs import SCHEMAS
from popstrata.sources.lake import Lake
from tests.awkward_tables import write_edge_case_tables
from tests.building import settings, write_input

TEST_SETTINGS = {
    # Retry failed tasks and stages, as a cluster would.
    "spark.master": "local[4,2]",
    "spark.stage.maxConsecutiveAttempts": "100",
    "spark.driver.memory": "3g",
    # Test jobs are too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}
# Force the large-table code paths on inputs of only a few hundred rows.
LARGE_TABLE_SETTINGS = {
    BROADCAST_BYTES_CONF: "-1",
    HOT_KEY_ROWS_CONF: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
MAX_INJECTED_FAILURES = 20


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_local_session(4, TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with many ties, nulls, duplicates and malformed values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every input table exists but is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_input(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with broadcast joins, and once with shuffle joins and salting."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Simulate shuffle file loss by unregistering all map outputs a few times per second."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_outputs():
        for _ in range(MAX_INJECTED_FAILURES):
            if not stop_event.wait(0.3):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()

"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.rows import DataFolder
from tideline import settings

# Test jobs are too short to benefit from the optimising JIT compiler.
SHORT_RUN_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a non-UTC time zone, since results must not depend on the zone."""
    session = (
        settings.session_builder("tideline-tests")
        .master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", 2)
        .config("spark.default.parallelism", 2)
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-input paths: many batches, hot keys, no broadcast joins."""
    session = spark.newSession()
    session.conf.set(settings.MAX_BYTES_PER_TRIGGER, 1)
    session.conf.set(settings.SMALL_INPUT_ROWS, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def wide(spark: SparkSession) -> SparkSession:
    """Return a session with 16 shuffle partitions and AQE coalescing disabled, to expose skew."""
    session = spark.newSession()
    session.conf.set(settings.SMALL_INPUT_ROWS, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each edge-case table as two files that arrive in sequence, and return the directory."""
    folder = DataFolder(tmp_path_factory.mktemp("awkward"))
    for dataset, rows in generate_edge_case_tables(seed=1):
        folder.add(dataset, rows[::2])
        folder.add(dataset, rows[1::2])
    return folder.path


@pytest.fixture
def folder(tmp_path: Path) -> DataFolder:
    """Return a data directory with empty tables for a test to populate."""
    return DataFolder(tmp_path / "data")

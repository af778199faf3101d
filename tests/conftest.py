"""Shared pytest fixtures for the Spark session and the input datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from svframes.schemas import TABLE_SCHEMAS
from svframes.session import build_session
from tests.awkward import EdgeCaseStudy
from tests.tables import write_input_tables

# Use tiny batches and partitions so that small test tables span several of each, as large tables do.
SMALL_PARTITION_CONFIG = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}

# On small tables, query planning and compilation dominate the runtime.
FAST_STARTUP_CONFIG = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_config = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session(
        os.cpu_count(), SMALL_PARTITION_CONFIG | FAST_STARTUP_CONFIG | checkpoint_config
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_option(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_values = {}

    def set_conf(key: str, value) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


def _get_test_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return EdgeCaseStudy(seed=7).tables()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_rows) -> str:
    return write_input_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )

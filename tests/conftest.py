"""Shared fixtures for the Spark session and source export directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse import create_session
from tallyhouse.operators import sort_ranges
from tallyhouse.plans.refresh import refresh
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.findings import Findings
from tests.exports import generate_random_tables, write_exports
from tests.small_firm import SMALL_FIRM

# The tests run thousands of tiny jobs, so code compilation and memory allocation dominate runtime.
TEST_SPARK_CONFIG = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn768m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        **TEST_SPARK_CONFIG,
    }
    session = create_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample exports with about 26,000 order lines."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Sample exports ten times the size of ``sample_dir``, for testing estimates and models."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def make_exports(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Factory that writes the given tables to a new export directory. Omitted tables are empty."""
    return lambda **tables: write_exports(tmp_path_factory.mktemp("exports"), tables)


@pytest.fixture(scope="session")
def scrambled_dir(make_exports: Callable[..., str]) -> str:
    """Random exports with nulls, duplicates, ties, orphaned foreign keys and key skew."""
    return make_exports(**generate_random_tables(seed=1))


@pytest.fixture(scope="session")
def firm_dir(make_exports: Callable[..., str]) -> str:
    """Exports small enough to compute expected results by hand."""
    return make_exports(**SMALL_FIRM)


@pytest.fixture(scope="session")
def refreshed(
    spark: SparkSession, firm_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> tuple[Warehouse, list[Findings]]:
    """The ``SMALL_FIRM`` warehouse and its data quality findings. Tests must not modify it."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    return Warehouse(spark, root), refresh(spark, root, source_dir=firm_dir)


@pytest.fixture(scope="session")
def warehouse(refreshed: tuple[Warehouse, list[Findings]]) -> Warehouse:
    return refreshed[0]


@pytest.fixture
def small_ranges(monkeypatch: pytest.MonkeyPatch) -> None:
    """Split even a small DataFrame into many sort ranges to simulate a large table."""
    monkeypatch.setattr(sort_ranges, "MAX_RANGE_ROWS", 50)


@pytest.fixture
def cluster_like(spark: SparkSession) -> SparkSession:
    """A session with auto-broadcast disabled and a skewed partition threshold of a few KB."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }.items():
        session.conf.set(key, value)
    return session

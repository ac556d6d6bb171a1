"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Spark SQL performance settings that the jobs are tuned for. None of them affects results.
_TUNING_CONFIG = {
    # Most joins here feed an aggregation on the join key. By default, AQE leaves a skewed partition
    # of such a join in one task to avoid an extra shuffle for the aggregation. Force the split.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A shuffled order line is about 15 bytes, so with the defaults a partition would need roughly
    # 17 million rows to be considered skewed.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer shuffled hash join to sort-merge join if every partition's runtime size is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Write a table's year partitions concurrently to avoid sorting its rows by year.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
}

# Defaults for sessions created by this library. They can be overridden through ``config``.
_DEFAULT_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Above 2,000 partitions, Spark reports average shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the warehouse. ``master`` defaults to spark-submit's setting."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**_DEFAULT_CONFIG, **(config or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL tuning settings without overriding any that are already set."""
    for name, value in _TUNING_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently, so that small jobs do not leave the cluster idle.

    Waits for all jobs to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]

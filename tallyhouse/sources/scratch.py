"""Materialize intermediate results in a scratch directory shared by all executors.

Intermediates that are read more than once are written as Parquet instead of being cached: they
survive executor loss, downstream steps benefit from column pruning, and the planner gets accurate
size statistics before choosing a join strategy.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("intermediates")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder below ``spark.checkpoint.dir``, grouped by application."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_checkpoint_dir(spark)}/tallyhouse-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back to truncate its lineage."""
    spark = frame.sparkSession
    path = new_scratch_dir(spark, "step")
    _scratch_paths.get([]).append((spark, path))
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_intermediates() -> Iterator[None]:
    """On exit, delete the directories :func:`materialize` created in the wrapped block or function.

    Intended for jobs that write out their results. DataFrames built inside this context must not
    be read after it exits.
    """
    scratch_paths: list[tuple[SparkSession, str]] = []
    token = _scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for spark, path in scratch_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()

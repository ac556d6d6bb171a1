"""Read and write small JSON records on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

from __future__ import annotations

import json
import posixpath

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically create the JSON file ``path`` by writing and renaming a temporary file."""
    parent_dir, name = posixpath.split(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{parent_dir}/.{name}.draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Parse the JSON file at ``path``, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file or directory at ``path``, or 0 if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the files matching a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path))


class Journal:
    """An append-only log of numbered JSON records in a single directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def numbers(self) -> list[int]:
        """Return the IDs of all records in ascending order."""
        file_system, journal_dir = resolve_hadoop_path(self._spark, self._folder)
        if not file_system.exists(journal_dir):
            return []
        names = (
            status.getPath().getName() for status in file_system.listStatus(journal_dir)
        )
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def read(self, record_id: int) -> dict | None:
        """Return the record with the given ID, or None if it does not exist."""
        return read_json_file(self._spark, self._path(record_id))

    def last(self) -> dict | None:
        """Return the record with the highest ID, or None if the journal is empty."""
        record_ids = self.numbers()
        return self.read(record_ids[-1]) if record_ids else None

    def write(self, record_id: int, record: dict) -> None:
        """Write a record with the given ID."""
        write_record(self._spark, self._path(record_id), record)

    def append(self, record: dict) -> None:
        """Append a record with the next sequential ID."""
        self.write(max(self.numbers(), default=0) + 1, record)

    def _path(self, record_id: int) -> str:
        return f"{self._folder}/{record_id:010d}.json"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

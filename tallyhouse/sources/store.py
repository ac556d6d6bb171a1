"""A warehouse layer stored as Parquet tables under a single root directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import configure_session
from tallyhouse.sources.exports import TableSource
from tallyhouse.sources.files import read_json_file, write_record
from tallyhouse.sources.scratch import new_scratch_dir

_METADATA_FILE = "_table.json"


def parquet_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options for fast Zstandard compression, unless the session sets a codec."""
    if spark.conf.get("spark.sql.parquet.compression.codec", None):
        return {}
    return {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class IncompleteTableError(LookupError):
    """The table was never written, or its last write did not finish."""


class Store(TableSource, Protocol):
    """Storage interface for a layer, implemented by :class:`TableStore` and ``CatalogStore``."""

    def labels(self, name: str) -> dict[str, str] | None:
        """Return the table's labels, or None if the table is not committed."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        labels: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the table's data, partitioning and schema."""


class TableStore:
    """Parquet tables that support full and partition-level overwrites.

    A table is committed once a metadata file with its schema and labels exists alongside the data
    files. The metadata is written last, so a partially written table is never read.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open a store at ``root``, defaulting to a new scratch directory."""
        self.spark = configure_session(spark)
        self.root = root or new_scratch_dir(spark, "tables")

    def path(self, name: str) -> str:
        """Return the directory of the table ``name``."""
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a committed table."""
        schema = StructType.fromJson(self._finished_record(name)["schema"])
        return self.spark.read.schema(schema).parquet(self.path(name))

    def labels(self, name: str) -> dict[str, str] | None:
        """Return the table's labels, or None if the table is not committed."""
        metadata = self._record(name)
        return metadata and metadata["labels"]

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        labels: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the table's data, partitioning and schema."""
        self._overwrite(name, rows, partition_by, "static")
        metadata = {
            "schema": rows.schema.jsonValue(),
            "partition_by": list(partition_by),
            "labels": dict(labels or {}),
        }
        write_record(self.spark, f"{self.path(name)}/{_METADATA_FILE}", metadata)

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Spark stages the new files and swaps them in on commit, so ``rows`` may be derived from
        the partitions being overwritten.
        """
        metadata = self._finished_record(name)
        rows = rows.to(StructType.fromJson(metadata["schema"]).toNullable())
        self._overwrite(name, rows, metadata["partition_by"], "dynamic")

    def _overwrite(
        self, name: str, rows: DataFrame, partition_by: Sequence[str], scope: str
    ) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", scope)
        writer = writer.options(**parquet_options(self.spark))
        writer.partitionBy(*partition_by).parquet(self.path(name))

    def _record(self, name: str) -> dict | None:
        return read_json_file(self.spark, f"{self.path(name)}/{_METADATA_FILE}")

    def _finished_record(self, name: str) -> dict:
        metadata = self._record(name)
        if metadata is None:
            raise IncompleteTableError(f"no finished table at {self.path(name)}")
        return metadata

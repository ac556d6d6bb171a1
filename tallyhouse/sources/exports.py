"""Readers for the order system's raw tables."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import conform_to_schema
from tallyhouse.session import configure_session
from tallyhouse.sources.schemas import raw_schema


class TableSource(Protocol):
    """Interface for reading tables by name, e.g. from an export directory or a warehouse layer."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``."""


class Exports:
    """A directory with one ``<table>.parquet`` file or subdirectory per raw table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        """Read the export ``name`` with its declared schema."""
        return self.spark.read.schema(raw_schema(name)).parquet(
            f"{self.folder}/{name}.parquet"
        )


class TypedTableSource:
    """Cast raw tables to their declared types, e.g. for a Bronze layer with inferred schemas."""

    def __init__(self, tables: TableSource) -> None:
        self.spark = tables.spark
        self._tables = tables

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` and conform it to its declared schema."""
        df = self._tables.read(name)
        schema = raw_schema(name)
        return df if df.schema == schema else conform_to_schema(df, schema)


class OverlayTableSource:
    """A table source that overrides selected tables with the given DataFrames."""

    def __init__(self, tables: TableSource, **overrides: DataFrame) -> None:
        self.spark = tables.spark
        self._tables = tables
        self._replaced = overrides

    def read(self, name: str) -> DataFrame:
        """Return the override for ``name``, falling back to the underlying source."""
        return (
            self._replaced[name] if name in self._replaced else self._tables.read(name)
        )

"""The star schema read interface and its storage-backed implementation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from tallyhouse.sources.exports import TableSource
from tallyhouse.sources.store import Store
from tallyhouse.star.schemas import FACT, PARTITION_COLUMNS, Relationship, surrogate_key


class Star(Protocol):
    """Read interface to the star schema, used by marts, reports and checks."""

    def table(self, name: str, *columns: str) -> DataFrame:
        """Return the given columns of a table (default: all)."""

    def sales_with(self, attributes: Mapping[str, Sequence[str]]) -> DataFrame:
        """Return the fact table with the given dimension attributes, null where the key is null."""

    def sales_of(self, members: Sequence[DataFrame], *columns: str) -> DataFrame:
        """Return ``columns`` of the fact rows that match every join key DataFrame in ``members``."""

    def join_columns(self, relationship: Relationship) -> tuple[str, str]:
        """Return the most efficient pair of join keys for ``relationship``."""

    def member_count(self, dimension: str) -> int:
        """Return the dimension's row count, cached after the first call."""


def with_dimension_attributes(
    df: DataFrame, star: Star, dimension: str, *attributes: str
) -> DataFrame:
    """Add a dimension's ``attributes`` to ``df`` with a left join on the surrogate key."""
    key = surrogate_key(dimension)
    return df.join(star.table(dimension, key, *attributes), key, "left")


def filter_by_members(df: DataFrame, members: Iterable[DataFrame]) -> DataFrame:
    """Semi-join ``df`` to each single-column DataFrame in ``members`` whose column it contains."""
    for keys_df in members:
        if keys_df.columns[0] in df.columns:
            df = df.join(keys_df, keys_df.columns, "left_semi")
    return df


class StoredStar:
    """The star schema as stored in the Silver layer."""

    def __init__(self, store: Store | TableSource) -> None:
        """The star schema is read-only if ``store`` is a plain ``TableSource``."""
        self.store = store
        self._member_counts: dict[str, int] = {}

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a stored table (default: all)."""
        df = self.store.read(name)
        return df.select(*columns) if columns else df

    def sales_with(self, attributes: Mapping[str, Sequence[str]]) -> DataFrame:
        """Return the stored fact table joined to the given dimension attributes."""
        sales = self.table(FACT)
        for dimension, names in attributes.items():
            sales = with_dimension_attributes(sales, self, dimension, *names)
        return sales

    def sales_of(self, members: Sequence[DataFrame], *columns: str) -> DataFrame:
        """Return ``columns`` of the fact rows that match every join key DataFrame in ``members``."""
        return filter_by_members(self.table(FACT), members).select(*columns)

    def join_columns(self, relationship: Relationship) -> tuple[str, str]:
        """Return the foreign key and surrogate key columns to join on."""
        return relationship.from_column, surrogate_key(relationship.to_table)

    def member_count(self, dimension: str) -> int:
        """Return the dimension's row count, cached after the first call."""
        if dimension not in self._member_counts:
            self._member_counts[dimension] = self.table(dimension).count()
        return self._member_counts[dimension]

    def replace(
        self, name: str, source: Star, labels: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite the stored table ``name`` with the corresponding table from ``source``."""
        self._member_counts.pop(name, None)
        self.store.replace(
            name, source.table(name), PARTITION_COLUMNS.get(name, ()), labels
        )

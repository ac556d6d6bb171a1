"""Join patterns that have no built-in Spark operator."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

# With a few numeric columns, this many rows make a hash table of about 100 MB.
MAX_BROADCAST_ROWS = 2_000_000
# Minimum number of IDs for which bitmap packing is worth the extra pass.
MIN_PACKED_IDS = 100_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if all columns are fixed-width and ``row_count`` is within the limit.

    Spark overestimates the size of any join result, and would shuffle the other side before
    learning the actual size. DataFrames with more rows or variable-length columns get no hint.
    """
    is_fixed_width = all(
        isinstance(f.dataType, NumericType | BooleanType) for f in df.schema
    )
    return F.broadcast(df) if is_fixed_width and row_count <= MAX_BROADCAST_ROWS else df


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its group's ``summary`` row, using null-safe equality on ``keys``.

    Use this rather than a window or a plain join to attach an aggregate to rows with skewed keys.
    A window moves the whole group into one task. A plain join reuses the aggregate's
    partitioning, which prevents adaptive query execution from splitting the group. The null-safe
    comparison forces a shuffle of both sides for the join itself, so a skewed group can be split.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(summary.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_as_of(
    rows: DataFrame, versions: DataFrame, key: str, day: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest version of its ``key`` with ``valid_from`` on or before ``day``.

    ``versions`` must have at most one row per key and date. Rows with a null key or day, or
    dated before their key's first version, get nulls.

    Versions are forward-filled over each key's distinct lookup dates rather than over the rows
    themselves. A key's window size is therefore bounded by the number of dates, regardless of its
    row count, and no row ever matches more than one version.
    """
    version_cols = [name for name in versions.columns if name != key]
    changes = versions.select(
        key, F.col(valid_from).alias(day), F.struct(*version_cols).alias("_version")
    )
    lookups = rows.select(key, day).distinct()
    timeline = changes.unionByName(lookups, allowMissingColumns=True).dropna(
        subset=[key, day]
    )
    is_lookup = F.col("_version").isNull()
    fill_window = (
        Window.partitionBy(key)
        .orderBy(day, is_lookup)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_versions = (
        timeline.withColumn(
            "_valid", F.last("_version", ignorenulls=True).over(fill_window)
        )
        .where(is_lookup)
        .select(key, day, "_valid.*")
    )
    return join_group_summary(rows, effective_versions, [key, day])


@dataclass(frozen=True)
class KeyRange:
    """The minimum and maximum ID in the column ``key``; both are None if there are no IDs.

    IDs increase over time, so a batch covers a narrow range. Used as a filter on the other side of
    a join, it is pushed down to the Parquet scan, which skips other data instead of shuffling it.
    """

    key: str
    low: int | None
    high: int | None

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyRange:
        """Compute the range of ``key`` in ``rows``."""
        ((low, high),) = rows.agg(F.min(key), F.max(key)).collect()
        return cls(key, low, high)

    def overlaps(self, low: int | None, high: int | None) -> bool:
        """Return whether this range overlaps the inclusive range from ``low`` to ``high``."""
        return None not in (self.low, low) and low <= self.high and self.low <= high

    def filter(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is within the range."""
        return rows.where(F.col(self.key).between(F.lit(self.low), F.lit(self.high)))


@dataclass(frozen=True)
class KeySet:
    """The IDs of a batch, used to look up its rows in a much larger table without shuffling it.

    The table is scanned only within the ID range, and the IDs are broadcast if they fit the limit.
    Large sets are first packed into bitmaps, with one row per 64 consecutive IDs. A batch that
    still exceeds the limit falls back to a regular join.

    Attributes:
        is_match: The join condition between a table and ``ids``.
    """

    ids: DataFrame
    span: KeyRange
    is_match: Column
    is_broadcast: bool

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeySet:
        """Build a key set from the integer column ``key``, computing its row count and range."""
        ((count, low, high),) = rows.agg(F.count("*"), F.min(key), F.max(key)).collect()
        key_range = KeyRange(key, low, high)
        if count >= MIN_PACKED_IDS:
            word_index = F.shiftright(key, 6)
            bit_mask = F.expr(f"shiftleft(1L, int(`{key}` & 63))")
            bitmaps = rows.groupBy(word_index.alias("_id")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
            if bitmaps.count() <= MAX_BROADCAST_ROWS:
                is_set = (word_index == F.col("_id")) & (
                    bit_mask.bitwiseAND(F.col("_bits")) != 0
                )
                return cls(F.broadcast(bitmaps), key_range, is_set, True)
        ids = broadcast_if_small(rows.select(F.col(key).alias("_id")), count)
        return cls(
            ids, key_range, F.col(key) == F.col("_id"), count <= MAX_BROADCAST_ROWS
        )

    def matching(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is in the set."""
        return self._join(self.span.filter(table), "left_semi")

    def others(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is not in the set."""
        return self._join(table, "left_anti")

    def flagged(self, table: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` marking rows whose key is in the set. IDs must be unique."""
        return (
            self._join(table, "left")
            .withColumn(name, F.isnotnull("_id"))
            .drop("_id", "_bits")
        )

    def _join(self, table: DataFrame, how: str) -> DataFrame:
        return table.join(self.ids, self.is_match, how)

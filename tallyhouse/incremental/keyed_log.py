"""An append-only table that uses key range pruning to look up keys without a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import KeyRange, KeySet
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.store import TableStore


class KeyRangeLog:
    """An append-only table that records each batch's min and max integer key for data skipping.

    Keys mostly increase over time, so new rows overlap few earlier batches, and the rest are pruned
    without listing their files. Out-of-order keys give the same results, only more slowly.
    """

    def __init__(self, store: TableStore, name: str, key: str) -> None:
        self.table = BatchTable(store, name)
        self._key = key

    def near(self, batch_id: int, df: DataFrame, like: DataFrame) -> DataFrame:
        """Return the rows stored before ``batch_id`` whose key appears in ``df``.

        If there are none, the result is empty with the schema of ``like``.
        """
        if not self.table.labels_before(batch_id):
            return like.limit(0)
        return self._within(batch_id, KeySet.of(df, self._key), like)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` to the table and record its key range."""
        self._append(batch_id, df, KeyRange.of(df, self._key))

    def append_unseen(self, batch_id: int, df: DataFrame) -> None:
        """Append one row per new key. Rows that share a key must be exact duplicates."""
        keys = KeySet.of(df, self._key)
        existing_df = self._within(batch_id, keys, like=df)
        self._append(
            batch_id, df.join(existing_df, self._key, "left_anti").distinct(), keys.span
        )

    def _append(self, batch_id: int, df: DataFrame, key_range: KeyRange) -> None:
        self.table.append(
            batch_id, df, labels={"low": key_range.low, "high": key_range.high}
        )

    def _within(self, batch_id: int, keys: KeySet, like: DataFrame) -> DataFrame:
        ranges = self.table.labels_before(batch_id)
        overlapping = [
            prev_id
            for prev_id, bounds in ranges.items()
            if keys.span.overlaps(**bounds)
        ]
        return (
            keys.matching(self.table.written_by(*overlapping))
            if overlapping
            else like.limit(0)
        )

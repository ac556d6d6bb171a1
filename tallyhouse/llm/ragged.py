"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorized text processing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of an integer array, with a leading zero."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = prefix_sums(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous value, including index 0."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> Ragged:
        """Build a ragged array from an Arrow list array, which must not contain nulls."""
        offsets = list_array.offsets.to_numpy().astype(np.int64)
        return cls(list_array.flatten().to_numpy(), offsets - offsets[0])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as Spark's signed longs."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return ranges(np.zeros(len(self), np.int64), self.lengths)

    def sum_by_row(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[ranges(self.bounds[indices], lengths)], prefix_sums(lengths)
        )

    def join_rows(self, groups: Ragged) -> Ragged:
        """Concatenate the rows indexed by each row of ``groups`` into one output row."""
        selected = self.take(groups.values)
        return Ragged(selected.values, selected.bounds[groups.bounds])

    def as_sets(self) -> Ragged:
        """Return the distinct values of each row, in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in range(len(self)):
            sorted_rows[row].sort()
        run_starts = find_run_starts(sorted_rows.values, self.rows())
        return Ragged(
            sorted_rows.values[run_starts], np.searchsorted(run_starts, self.bounds)
        )

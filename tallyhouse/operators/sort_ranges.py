"""Deterministic range partitioning by sort key, with one similarly sized range per task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

RANGE_COLUMN = "_range"

MIN_RANGE_ROWS = 16_384
MAX_RANGE_ROWS = 4_000_000
# Rows times columns. A task sorts this many values in about 100 MB, regardless of row width.
MAX_RANGE_VALUES = 8_000_000
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 32

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class SortRanges:
    """Range partitions in ascending order with nulls first, numbered from 0 in ``RANGE_COLUMN``.

    ``repartitionByRange`` resamples on every run, so two passes over a DataFrame may assign a row
    to different partitions. These boundaries are sampled once and embedded in the plan as literals,
    so every pass and every task retry assigns a row to the same range.

    Attributes:
        count: The number of ranges, which is also the number of tasks.
        has_hot_tie: Whether rows with the same sort key fill more than one range. No boundary can
            split them; aggregate them first or add a tiebreaker column.
    """

    def __init__(
        self, like: DataFrame, sort_keys: Sequence[Column], width: int | None = None
    ) -> None:
        """Compute the boundaries. ``like`` is counted and sampled, so it should be cheap to read.

        The ranges can be reused for any DataFrame with a similar sort key distribution. They are
        sized for rows of ``width`` columns, which defaults to the column count of ``like``.
        """
        self._sort_key = F.struct(
            *(key.alias(f"part_{n}") for n, key in enumerate(sort_keys))
        )
        self._spark = like.sparkSession
        keys = like.select(self._sort_key.alias("key"))
        row_count = keys.count()
        cores = self._spark.sparkContext.defaultParallelism
        target_count = _choose_range_count(row_count, width or len(like.columns), cores)
        boundaries = (
            _sample_boundaries(keys, row_count, target_count)
            if target_count > 1
            else []
        )
        self.count = len(boundaries) + 1
        self.has_hot_tie = self.count < target_count
        level_type = ArrayType(keys.schema["key"].dataType)
        self._levels = [
            F.from_json(
                F.lit(f"[{','.join(level)}]"), level_type, _JSON_TIMESTAMP_OPTIONS
            )
            for level in _binary_search_levels(boundaries)
        ]

    def cuts(self) -> DataFrame:
        """Return the lower boundary of each range after the first. Requires at least two ranges."""
        return self._spark.range(1, numPartitions=1).select(
            F.inline(F.concat(*self._levels))
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the range ID column, unless ``df`` already has it."""
        if RANGE_COLUMN in df.columns:
            return df
        keyed_df = df.withColumn("_sort_key", self._sort_key)
        assigned_df = self._count_cuts(
            keyed_df, RANGE_COLUMN, lambda boundary: boundary <= F.col("_sort_key")
        )
        return assigned_df.drop("_sort_key")

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by range, unless it already has the range ID column."""
        if RANGE_COLUMN in df.columns:
            return df
        return self.assign(df).repartitionById(self.count, RANGE_COLUMN)

    def join(
        self, rows: DataFrame, parents: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Repartition ``rows`` and join ``parents`` on ``key``, the first sort key, in one shuffle.

        A parent whose rows span several ranges is replicated to each of them, so a hot key is split
        across tasks. Join keys in ``rows`` must not be null, and the join type ``how`` must not
        keep unmatched parents.
        """
        if self.count == 1:
            return self.spread(rows.join(parents, key, how))
        spans = self._count_cuts(
            parents, "_first", lambda boundary: boundary["part_0"] < F.col(key)
        )
        spans = self._count_cuts(
            spans, "_last", lambda boundary: boundary["part_0"] <= F.col(key)
        )
        replicated = spans.select(
            *parents.columns,
            F.explode(F.sequence("_first", "_last")).alias(RANGE_COLUMN),
        )
        return self.spread(rows).join(
            replicated.repartitionById(self.count, RANGE_COLUMN),
            [key, RANGE_COLUMN],
            how,
        )

    def _count_cuts(
        self, df: DataFrame, name: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the number of boundaries that satisfy ``predicate`` as the column ``name``.

        Uses a binary search in which each level determines one bit of the count.
        """
        df = df.withColumn(name, F.lit(0))
        for level in self._levels:
            bit = F.when(predicate(F.get(level, name)), 1).otherwise(0)
            df = df.withColumn(name, F.col(name) * 2 + bit)
        return df


def _choose_range_count(row_count: int, width: int, cores: int) -> int:
    """Choose enough ranges to use all cores and keep each sort small, while avoiding tiny ranges."""
    min_for_parallelism = min(cores, math.ceil(row_count / MIN_RANGE_ROWS))
    min_for_size_limit = math.ceil(
        row_count / min(MAX_RANGE_ROWS, MAX_RANGE_VALUES / width)
    )
    return min(MAX_RANGES, max(1, min_for_parallelism, min_for_size_limit))


def _sample_boundaries(keys: DataFrame, row_count: int, range_count: int) -> list[str]:
    """Return the distinct range boundaries as JSON strings, in ascending key order.

    The sample is capped at about a million keys, regardless of the row count.
    """
    fraction = min(1.0, SAMPLES_PER_RANGE * max(range_count, 64) / row_count)
    step = F.size("keys") / range_count
    boundaries = F.transform(
        F.sequence(F.lit(1), F.lit(range_count - 1)),
        lambda n: F.get("keys", (n * step).cast("int")),
    )
    ((json_boundaries,),) = (
        keys.sample(fraction=fraction, seed=0)
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .select(
            F.transform(
                boundaries,
                lambda boundary: F.to_json(boundary, _JSON_TIMESTAMP_OPTIONS),
            )
        )
        .collect()
    )
    return list(dict.fromkeys(json_boundaries))


def _binary_search_levels(boundaries: Sequence[str]) -> list[Sequence[str]]:
    """Group the boundaries by their level in a binary search tree, starting at the root."""
    steps = (1 << bit for bit in reversed(range(len(boundaries).bit_length())))
    return [boundaries[step - 1 :: 2 * step] for step in steps]

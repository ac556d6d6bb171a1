"""Consecutive row numbers, ranks and exact quantiles for tables of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_group_summary
from tallyhouse.operators.ranged_window import RangedWindow
from tallyhouse.sources.scratch import materialize


def add_row_number(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, in ascending order of ``order_by``.

    ``df`` is read several times; materialize it first if it is expensive to compute.
    """
    prepared_df, window = build_balanced_window(df, order_by)
    return window.row_number(prepared_df, name).select(*df.columns, name)


def build_balanced_window(
    df: DataFrame, order_by: Sequence[str | Column], width: int | None = None
) -> tuple[DataFrame, RangedWindow]:
    """Return ``df`` and a global window whose ranges are balanced even with skewed sort keys.

    If a single sort key fills more than one range, ``df`` is materialized with a tiebreaker
    column so that range boundaries can split the tied rows. ``width`` is the number of columns
    at sort time, if it differs from that of ``df``.
    """
    window = RangedWindow(df, order_by, width=width)
    if not window.ranges.has_hot_tie:
        return df, window
    df = materialize(df.withColumn("_tie_breaker", F.monotonically_increasing_id()))
    return df, RangedWindow(df, [*order_by, "_tie_breaker"], width=width)


def rank_descending(df: DataFrame, value_col: str, name: str) -> DataFrame:
    """Rank all rows by ``value_col`` in descending order, nulls last; ties leave gaps.

    If one value has more rows than a task should sort, the distinct values are ranked and joined
    back. ``df`` is read several times; materialize it first if it is expensive to compute.
    """
    window = RangedWindow(df, [F.col(value_col).isNull(), -F.col(value_col)])
    if not window.ranges.has_hot_tie:
        return window.rank(df, name)
    value_counts = df.groupBy(value_col).agg(F.count("*").alias("_tied"))
    ranks = window.running_sums(value_counts, {"_reached": F.col("_tied")}).select(
        value_col, (F.col("_reached") - F.col("_tied") + 1).alias(name)
    )
    return join_group_summary(df, ranks, [value_col])


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    percentiles: Mapping[str, int],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` per group, ignoring nulls.

    Each percentile is the smallest value with at least that percentage of values at or below it.
    Returns the columns ``by``, ``value_count`` and one column per entry of ``percentiles``. Rows
    are weighted by the ``weight`` column if given, and otherwise count once.

    Equal values are counted before the shuffle and, unlike in Spark's exact percentile, no group is
    held in memory. ``df`` is read several times; materialize it first if it is expensive to compute.
    """
    non_null_df = df.where(F.col(value_col).isNotNull())
    histogram = non_null_df.groupBy(*by, value_col).agg(
        F.sum(weight or F.lit(1)).alias("_tied")
    )
    window = RangedWindow(non_null_df, [value_col], by)
    cumulative_counts = window.running_sums(histogram, {"_reached": F.col("_tied")})

    def quantile(percent: int) -> Column:
        meets_threshold = F.col("_reached") * 100 >= F.col("_reached_overall") * percent
        return F.min(F.when(meets_threshold, F.col(value_col)))

    return cumulative_counts.groupBy(*by).agg(
        F.zeroifnull(F.sum("_tied")).alias("value_count"),
        *(quantile(percent).alias(name) for name, percent in percentiles.items()),
    )

"""Window functions over groups, or whole tables, that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_group_summary
from tallyhouse.operators.sort_ranges import RANGE_COLUMN, SortRanges

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class RangedWindow:
    """``Window.partitionBy(*partition_by).orderBy(*order_by)``, distributed evenly across tasks.

    A regular window sorts each group in one task. This class range-partitions the rows by sort key,
    evaluates the function within each range, and adjusts the result with aggregates from the
    group's other ranges. Results are exact: sampling only determines the range boundaries.

    The order is ascending with nulls first; negate a numeric column to sort it descending.

    Attributes:
        ranges: The ranges sampled from ``like``. The window can be applied to any DataFrame with a
            similar sort key distribution, and to the result of ``ranges.join`` without a shuffle.
            Pass that DataFrame's column count as ``width`` if it differs from that of ``like``.
    """

    def __init__(
        self,
        like: DataFrame,
        order_by: Sequence[str | Column],
        partition_by: Sequence[str] = (),
        width: int | None = None,
    ) -> None:
        self._group = list(partition_by)
        self._order = [F.col(key) if isinstance(key, str) else key for key in order_by]
        self._inside = Window.partitionBy(RANGE_COLUMN, *self._group).orderBy(
            *self._order
        )
        self._across = Window.partitionBy(*self._group).orderBy(RANGE_COLUMN)
        self.ranges = SortRanges(like, [*map(F.col, self._group), *self._order], width)

    def row_number(
        self, df: DataFrame, name: str, outline: DataFrame | None = None
    ) -> DataFrame:
        """Add each row's 1-based row number within its group as the column ``name``.

        Counting the rows per range takes a pass over the sort keys. If ``df`` is expensive, pass
        a cheaper DataFrame with exactly the same sort keys, including duplicates, as ``outline``.
        """
        return self._place(df, df if outline is None else outline, F.row_number(), name)

    def rank(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's 1-based rank within its group as the column ``name``; ties share a rank."""
        return self._place(df, df, F.rank(), name)

    def running_sums(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add a running sum ``<name>`` and group total ``<name>_overall`` per non-null value."""
        carried, sum_cols = {}, []
        for name, value in values.items():
            offset_col = f"_{name}_before"
            total_col = f"_{name}_overall"
            carried[offset_col] = F.sum(f"_{name}").over(
                self._across.rowsBetween(*_PRECEDING_FRAME)
            )
            carried[total_col] = F.sum(f"_{name}").over(
                self._across.rowsBetween(*_UNBOUNDED_FRAME)
            )
            running_sum = F.sum(value).over(
                self._inside.rowsBetween(*_CUMULATIVE_FRAME)
            )
            range_total = F.sum(value).over(self._inside.rowsBetween(*_UNBOUNDED_FRAME))
            sum_cols.append((running_sum + F.zeroifnull(offset_col)).alias(name))
            sum_cols.append(F.coalesce(total_col, range_total).alias(f"{name}_overall"))
        per_range = [F.sum(value).alias(f"_{name}") for name, value in values.items()]
        return self._carry_over(df, df, per_range, carried).select(
            *df.columns, *sum_cols
        )

    def lag(self, df: DataFrame, value_col: str, name: str) -> DataFrame:
        """Add the non-null column ``value_col`` from the group's previous row as ``name``."""
        last_value = F.max_by(value_col, F.struct(*self._order))
        return self._neighbour(df, value_col, name, edge=last_value, offset=-1)

    def lead(self, df: DataFrame, value_col: str, name: str) -> DataFrame:
        """Add the non-null column ``value_col`` from the group's next row as ``name``."""
        first_value = F.min_by(value_col, F.struct(*self._order))
        return self._neighbour(df, value_col, name, edge=first_value, offset=1)

    def _place(
        self, df: DataFrame, outline: DataFrame, rank_expr: Column, name: str
    ) -> DataFrame:
        partitioned_df = self._carry_over(
            df,
            outline,
            per_range=[F.count("*").alias("_rows")],
            carried={
                "_before": F.sum("_rows").over(
                    self._across.rowsBetween(*_PRECEDING_FRAME)
                )
            },
        )
        group_rank = rank_expr.over(self._inside).cast("bigint") + F.zeroifnull(
            "_before"
        )
        return partitioned_df.select(*df.columns, group_rank.alias(name))

    def _neighbour(
        self, df: DataFrame, value_col: str, name: str, edge: Column, offset: int
    ) -> DataFrame:
        partitioned_df = self._carry_over(
            df,
            df,
            per_range=[edge.alias("_edge")],
            carried={"_beyond": F.lead("_edge", offset).over(self._across)},
        )
        adjacent_value = F.coalesce(
            F.lead(value_col, offset).over(self._inside), "_beyond"
        )
        return partitioned_df.select(*df.columns, adjacent_value.alias(name))

    def _carry_over(
        self,
        df: DataFrame,
        outline: DataFrame,
        per_range: Sequence[Column],
        carried: Mapping[str, Column],
    ) -> DataFrame:
        """Repartition by range and join each group's aggregates from its other ranges."""
        partitioned_df = self.ranges.spread(df)
        if self.ranges.count == 1:
            return partitioned_df.withColumns(dict.fromkeys(carried, F.lit(None)))
        keys = [RANGE_COLUMN, *self._group]
        range_summary = (
            self.ranges.assign(self._in_cut_groups(outline))
            .groupBy(*keys)
            .agg(*per_range)
            .select(*keys, *(value.alias(name) for name, value in carried.items()))
        )
        # Each boundary splits one group, so the broadcast has fewer than 2 * MAX_RANGES rows.
        return join_group_summary(partitioned_df, F.broadcast(range_summary), keys)

    def _in_cut_groups(self, df: DataFrame) -> DataFrame:
        """Filter to groups that contain a range boundary. Every other group fits in one range."""
        if not self._group:
            return df
        boundaries = self.ranges.cuts()
        groups = boundaries.select(boundaries.columns[: len(self._group)]).toDF(
            *self._group
        )
        return join_group_summary(df, F.broadcast(groups), self._group, "left_semi")

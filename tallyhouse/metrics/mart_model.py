"""Query the stored data marts without reading the fact table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.metrics.binding import register_mart_views
from tallyhouse.metrics.request import selection_predicate, top_groups
from tallyhouse.settings import RunSettings
from tallyhouse.sources.store import Store

ROW_COUNT = "mart_rows"

# Mart doubles have at most four decimal places, so casting to these types keeps sums exact.
_SUM_TYPES = {"bigint": "bigint", "double": "decimal(28,4)"}


@dataclass(frozen=True)
class MartRequest:
    """A grouped aggregation over a single mart. Marts have no relationships to join on.

    Attributes:
        measures: Numeric columns to sum, or ``mart_rows`` for the row count. An order is counted
            once for every mart row it contributes to.
        by: The columns to group by. Nulls form their own group.
        where: Filters by column, as in ``Request``.
        top: Limit the result to the top N groups, as in ``Request``.
    """

    mart: str
    measures: Sequence[str] = ()
    by: Sequence[str] = ()
    where: Mapping[str, object] = field(default_factory=dict)
    top: int | None = None

    def __post_init__(self) -> None:
        if not (self.measures or self.by) or set(self.measures) & set(self.by):
            raise ValueError(
                "a request needs measures or attributes, and no column as both"
            )
        if self.top is not None and (self.top < 1 or not self.measures):
            raise ValueError("top must be positive and needs a measure")


class MartModel:
    """The six marts, validated against their declared schemas and registered as views."""

    def __init__(self, gold: Store, settings: RunSettings | None = None) -> None:
        self.marts = register_mart_views(gold, settings)

    def answer(self, request: MartRequest) -> DataFrame:
        """Filter the mart and return the requested attributes and sums, one row per group."""
        if request.mart not in self.marts:
            raise ValueError(
                f"unknown mart {request.mart!r}: use one of {list(self.marts)}"
            )
        df = self.marts[request.mart]
        if unknown_columns := {*request.by, *request.where} - set(df.columns):
            raise ValueError(f"{request.mart} has no column {sorted(unknown_columns)}")
        for column, selection in request.where.items():
            df = df.where(selection_predicate(column, selection))
        if not request.measures:
            return df.select(*request.by).distinct()
        totals_df = df.groupBy(*request.by).agg(
            *(_measure_aggregate(df, name) for name in request.measures)
        )
        return top_groups(totals_df, request.measures[0], request.by, request.top)


def _measure_aggregate(mart_df: DataFrame, name: str) -> Column:
    if name == ROW_COUNT:
        return F.count("*").alias(name)
    sum_type = _SUM_TYPES.get(dict(mart_df.dtypes).get(name))
    if sum_type is None:
        raise ValueError(f"{name!r} is not a numeric column of the mart")
    return F.sum(F.col(name).cast(sum_type)).alias(name)

"""Skew-aware aggregation on a high-cardinality key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 200_000
_SAMPLES_PER_HOT_KEY = 100
# Any key beyond this limit accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000


def aggregate_by_key(
    rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(rows)`` in a single shuffle. Each of its steps must group by ``key``.

    When there are more distinct keys than rows per task, map-side partial aggregation only widens
    rows without reducing their count, so the input is repartitioned by ``key`` first. Only hot
    keys, which would overload a task, still use partial aggregation. Results are exact: sampling
    only decides which keys are treated as hot. ``rows`` is evaluated several times.
    """
    sample_df = rows.select(key).sample(
        fraction=_SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, seed=0
    )
    frequent_keys_df = (
        sample_df.groupBy(key).count().where(F.col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    hot_keys = [
        row[key]
        for row in frequent_keys_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]
    if not hot_keys:
        return aggregate(rows.repartition(key))
    non_null_hot_keys = [value for value in hot_keys if value is not None]
    is_hot = F.when(F.isnull(key), None in hot_keys).otherwise(
        F.col(key).isin(non_null_hot_keys)
    )
    non_hot_agg_df = aggregate(rows.where(~is_hot).repartition(key))
    return non_hot_agg_df.unionByName(aggregate(rows.where(is_hot)))

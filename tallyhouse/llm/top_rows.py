"""Collect the top-k rows of a large DataFrame."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The cutoff's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def collect_top_rows(
    df: DataFrame, limit: int, score: Column, tie_breaker: str
) -> pa.Table:
    """Collect the ``limit`` rows with the highest ``score``, in descending score order.

    In a plain top-k, every task emits ``limit`` rows. To avoid this, a quantile sketch first finds
    a cutoff score that at least ``limit`` rows reach, so the tasks emit only slightly more than
    ``limit`` rows in total.
    """
    n_rows = df.count()
    cutoff_quantile = 1 - limit / max(n_rows, 1) - 2 / _QUANTILE_ACCURACY
    if cutoff_quantile > 0.5:
        ((cutoff,),) = df.agg(
            F.percentile_approx(score, cutoff_quantile, _QUANTILE_ACCURACY)
        ).collect()
        df = df.where(score >= cutoff)
    return df.orderBy(score.desc(), tie_breaker).limit(limit).toArrow()

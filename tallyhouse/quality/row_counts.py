"""Validation of table row counts against expectations."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import union_all
from tallyhouse.quality.findings import OK, WARN
from tallyhouse.sources.exports import TableSource

MIN_ROW_COUNT_PERCENT = 98


@dataclass(frozen=True)
class Expectation:
    """The expected row count of a table.

    The count must equal ``rows`` if ``exact`` is set, and otherwise be at least 98% of it. Any
    count passes when ``rows`` is None.
    """

    rows: int | None = None
    exact: bool = False


def count_rows(table: DataFrame) -> DataFrame:
    """Return one row with the table's ``row_count``. For Parquet, this uses footer metadata."""
    return table.agg(F.count("*").alias("row_count"))


def check_row_counts(
    source: TableSource,
    expectations: Mapping[str, Expectation],
    compute_metrics: Callable[[DataFrame], DataFrame] = count_rows,
) -> DataFrame:
    """Return one row per expected table with its 1-based position, metrics and status.

    ``compute_metrics`` aggregates a table to one row with ``row_count`` and any other metrics.
    """
    metrics_df = union_all(
        compute_metrics(source.read(name)).select(
            F.lit(name).alias("table_name"),
            F.lit(position).alias("position"),
            F.lit("exact" if expectation.exact else "minimum").alias("count_rule"),
            F.lit(expectation.rows).cast("bigint").alias("expected_rows"),
            "*",
        )
        for position, (name, expectation) in enumerate(expectations.items(), start=1)
    )
    actual = F.col("row_count")
    expected = F.col("expected_rows")
    is_violation = F.when(F.col("count_rule") == "exact", actual != expected).otherwise(
        actual * 100 < expected * MIN_ROW_COUNT_PERCENT
    )
    return metrics_df.withColumn("status", F.when(is_violation, WARN).otherwise(OK))

"""Entry points that each backfill one streaming job from a directory of raw exports.

Exports are replayed in three batches. The job stops after each batch and resumes from its
checkpoint for the next. Tables are written under ``root`` (default: a new scratch directory) and
read back from there. Rerunning with the same ``root`` resumes the backfill where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import present
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.jobs import (
    DailyRevenue,
    LineLoader,
    LineMatcher,
    StatusTracker,
)
from tallyhouse.streaming.landing import LandingZone

_LINES_TABLE = "raw_sales_order_lines"


def stream_bronze_lines(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Load the order lines as a stream, deduplicating by ``line_id``."""
    raw = Exports(spark, source_dir)
    store = TableStore(spark, root)
    job = LineLoader(store)
    _landing_zone(store, "lines").backfill(raw, [_LINES_TABLE], job.start)
    return job.read()


def stream_daily_revenue(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate a stream of order lines into revenue and profit by order date and territory."""
    raw = Exports(spark, source_dir)
    store = TableStore(spark, root)
    job = DailyRevenue(store, raw)
    _landing_zone(store, "revenue").backfill(raw, [_LINES_TABLE], job.start)
    return present(job.read())


def stream_order_line_match(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Join the line and header streams, flagging lines with no header within the time tolerance."""
    raw = Exports(spark, source_dir)
    store = TableStore(spark, root)
    job = LineMatcher(store)
    _landing_zone(store, "matches").backfill(
        raw, [_LINES_TABLE, "raw_sales_orders"], job.start
    )
    return job.read()


def stream_order_status(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Track the latest status of each order in the order update stream."""
    raw = Exports(spark, source_dir)
    store = TableStore(spark, root)
    job = StatusTracker(store)
    _landing_zone(store, "status").backfill(raw, ["raw_order_updates"], job.start)
    return job.read()


def _landing_zone(store: TableStore, job_name: str) -> LandingZone:
    return LandingZone(store.spark, store.path(f"_landing/{job_name}"))

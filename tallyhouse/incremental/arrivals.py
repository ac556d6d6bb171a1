"""Batching by arrival time, and buffering of order lines with late-arriving headers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.incremental.keyed_log import KeyRangeLog
from tallyhouse.operators.joins import KeySet
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore


def split_by_arrival(df: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split ``df`` by ``created_at`` into batches before, between and after ``cutoffs``.

    The cutoffs must be in ascending order.
    """
    boundaries = [F.lit(cutoff.isoformat()).cast("timestamp_ntz") for cutoff in cutoffs]
    created_at = F.col("created_at")
    batches = []
    for start, end in pairwise([None, *boundaries, None]):
        batch_df = df if start is None else df.where(created_at >= start)
        batches.append(batch_df if end is None else batch_df.where(created_at < end))
    return batches


class WaitingRoom:
    """Buffers order lines, with no timeout, until their order header arrives.

    Both tables are append-only, and each batch looks up only its own orders. A line that never
    gets a header is therefore written once and never reprocessed.

    Attributes:
        headers: Stored table of the order headers received so far.
        waiting: Stored table of the lines that arrived before their header.
    """

    HEADER_COLUMNS = (
        "order_id",
        "customer_id",
        "territory_id",
        "order_date",
        "currency_code",
    )

    def __init__(self, store: TableStore, job_name: str) -> None:
        self.headers = KeyRangeLog(store, f"{job_name}_order_headers", "order_id")
        self.waiting = KeyRangeLog(store, f"{job_name}_waiting_lines", "order_id")

    def admit(self, batch_id: int, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Ingest a batch and return the newly matched lines, joined to their headers.

        ``line_batch`` records the batch in which each line arrived. Only state from earlier
        batches is read, so retrying an interrupted batch gives the same result.
        """
        headers = orders.selectExpr(*self.HEADER_COLUMNS, "created_at AS ordered_at")
        lines = lines.withColumn("line_batch", F.lit(batch_id))
        stored_headers = self.headers.near(batch_id, lines, like=headers)
        candidate_lines = self.waiting.near(batch_id, headers, like=lines).unionByName(
            lines
        )
        joined_df = candidate_lines.join(
            stored_headers.unionByName(headers), "order_id", "left"
        )
        materialized_df, _ = run_concurrently(
            lines.sparkSession,
            [
                partial(materialize, joined_df),
                partial(self.headers.append, batch_id, headers),
            ],
        )
        has_header = F.col("ordered_at").isNotNull()
        self.waiting.append(
            batch_id, materialized_df.where(~has_header).select(*lines.columns)
        )
        return materialized_df.where(has_header)

    def still_waiting(self, batch_id: int) -> DataFrame:
        """Return the lines that still have no header as of a completed batch."""
        headers = self.headers.table.after(batch_id)
        lines = self.waiting.table.after(batch_id)
        return lines.join(
            KeySet.of(lines, "order_id").matching(headers), "order_id", "left_anti"
        )

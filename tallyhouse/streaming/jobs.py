"""Structured Streaming jobs.

Late data must never be dropped, so no job uses a watermark. Spark's state stores would grow
unbounded without one, so state is kept in tables, where each micro-batch looks up only its own
keys. Each job writes to a :class:`BatchTable` using Spark's batch ID, which makes writes idempotent
when a micro-batch is retried after a failure.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.frames import union_all
from tallyhouse.incremental.arrivals import WaitingRoom
from tallyhouse.incremental.keyed_log import KeyRangeLog
from tallyhouse.operators.joins import KeySet
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.exports import TableSource
from tallyhouse.sources.files import exists
from tallyhouse.sources.scratch import materialize, temporary_intermediates
from tallyhouse.sources.store import TableStore
from tallyhouse.star.pricing import (
    daily_rates,
    with_usd_amounts,
    join_order_headers,
    with_fx_rate,
)


class _StreamJob:
    """Base class for a streaming job that maintains one table and a checkpoint alongside it."""

    def __init__(self, store: TableStore, name: str, every: str | None) -> None:
        self.table = BatchTable(store, name)
        self._progress = store.path(f"_progress/{name}")
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def read(self) -> DataFrame:
        """Read the output table as of the last committed micro-batch."""
        return self.table.read()

    def _start(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        # Without the checkpoint, batch IDs restart at 0 and the table would skip those batches.
        if self.table.has(0) and not exists(df.sparkSession, self._progress):
            raise RuntimeError(
                f"the progress at {self._progress} is gone; start a new table"
            )
        process_batch = temporary_intermediates()(handler)
        writer = df.writeStream.foreachBatch(process_batch).trigger(**self._trigger)
        return writer.option("checkpointLocation", self._progress).start()


class LineLoader(_StreamJob):
    """Appends order lines to a Bronze table, dropping duplicates however late they arrive.

    Lines are deduplicated against the table itself, because a state store would have to retain
    every line ID indefinitely. Each micro-batch reads only the stored IDs in its own key range.
    """

    TABLE = "streamed_sales_order_lines"

    def __init__(self, store: TableStore, every: str | None = None) -> None:
        """``every`` is the trigger interval, e.g. "1 minute". If None, stop once caught up."""
        super().__init__(store, self.TABLE, every)
        self._lines = KeyRangeLog(store, self.TABLE, "line_id")

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start or resume loading the ``lines`` stream."""
        return self._start(lines, self._load)

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        self._lines.append_unseen(batch_id, lines)


class DailyRevenue(_StreamJob):
    """Incrementally aggregates revenue and profit by order date and territory.

    Late-arriving lines always count toward their order date. The only state is the stored totals,
    with one row per date and territory.
    """

    def __init__(
        self, store: TableStore, raw: TableSource, every: str | None = None
    ) -> None:
        """Orders and FX rates are reloaded from ``raw`` for each micro-batch."""
        super().__init__(store, "daily_territory_revenue", every)
        self._raw = raw

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start or resume aggregating the ``lines`` stream."""
        return self._start(lines, self._add)

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        # Join inside foreachBatch, since a stream-static join would shuffle all orders every batch.
        orders = KeySet.of(lines, "order_id").matching(
            self._raw.read("raw_sales_orders")
        )
        rates = daily_rates(self._raw.read("raw_exchange_rates"))
        group_keys = ("order_date", "territory_id")
        sales = with_usd_amounts(
            join_order_headers(lines, with_fx_rate(orders, rates))
        ).selectExpr(
            *group_keys,
            "1L AS line_count",
            "quantity AS units",
            "extended_price_usd AS revenue_usd",
            "gross_profit_usd",
        )
        sums = [
            F.sum(name).alias(name) for name in sales.columns if name not in group_keys
        ]
        combined_df = sales.unionByName(self.table.before(batch_id, like=sales))
        self.table.replace(batch_id, combined_df.groupBy(*group_keys).agg(*sums))


class LineMatcher(_StreamJob):
    """Matches each line to its order header if they were created within a week of each other.

    Matching uses event time (``created_at``), not arrival time. A line's result is final once its
    header arrives. Until then, the line is buffered in a table and reported as unmatched.
    """

    TOLERANCE = timedelta(hours=168)

    def __init__(self, store: TableStore, every: str | None = None) -> None:
        """``every`` is the trigger interval, e.g. "1 minute". If None, stop once caught up."""
        super().__init__(store, "line_matches", every)
        self._arrivals = WaitingRoom(store, "line_matches")

    def start(self, lines: DataFrame, orders: DataFrame) -> StreamingQuery:
        """Start or resume matching the two streams, which share one checkpoint."""
        line = F.struct("line_id", "order_id", "extended_price", "created_at")
        header = F.struct(*WaitingRoom.HEADER_COLUMNS, "created_at")
        streams = [
            lines.select(line.alias("line")),
            orders.select(header.alias("header")),
        ]
        return self._start(union_all(streams), self._judge)

    def read(self) -> DataFrame:
        """Return all lines received so far, both matched and unmatched."""
        pending_lines = self._arrivals.still_waiting(
            self.table.last_batch()
        ).selectExpr("line_id", "order_id", "extended_price", "false AS matched")
        return union_all([self.table.read(), pending_lines])

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        orders, lines = (
            batch_df.dropna(subset=k).select(f"{k}.*") for k in ("header", "line")
        )
        is_matched = F.abs(F.col("created_at") - F.col("ordered_at")) <= F.lit(
            self.TOLERANCE
        )
        header_columns = ("customer_id", "order_date", "currency_code")
        match_results = self._arrivals.admit(batch_id, orders, lines).select(
            "line_id",
            "order_id",
            "extended_price",
            is_matched.alias("matched"),
            *(F.when(is_matched, F.col(name)).alias(name) for name in header_columns),
        )
        self.table.append(batch_id, match_results)


class StatusTracker(_StreamJob):
    """Tracks the latest status of each updated order, handling duplicate and out-of-order updates.

    Each micro-batch is deduplicated against an update log. The new updates are then merged with
    each order's stored row and upserted.
    """

    _SHOWN = ("update_id", "status", "required_date", "shipped_date")

    def __init__(self, store: TableStore, every: str | None = None) -> None:
        """``every`` is the trigger interval, e.g. "1 minute". If None, stop once caught up."""
        super().__init__(store, "order_status", every)
        self._updates = KeyRangeLog(store, "order_status_updates", "update_id")

    def start(self, updates: DataFrame) -> StreamingQuery:
        """Start or resume processing the ``updates`` stream."""
        return self._start(
            updates.select("order_id", *self._SHOWN, "created_at"), self._merge
        )

    def _merge(self, updates: DataFrame, batch_id: int) -> None:
        self._updates.append_unseen(batch_id, updates)
        new_df = self._updates.table.written_by(batch_id).selectExpr(
            "order_id",
            *self._SHOWN,
            "created_at AS updated_at",
            "1L AS update_count",
            "if(status = 'Shipped', created_at, NULL) AS first_shipped_at",
        )
        stored_df = KeySet.of(new_df, "order_id").matching(
            self.table.before(batch_id, like=new_df)
        )
        latest_update = F.max(F.struct("updated_at", *self._SHOWN))
        statuses = (
            new_df.unionByName(stored_df)
            .groupBy("order_id")
            .agg(
                *(
                    latest_update[name].alias(name)
                    for name in (*self._SHOWN, "updated_at")
                ),
                F.sum("update_count").alias("update_count"),
                F.min("first_shipped_at").alias("first_shipped_at"),
            )
        )
        self.table.upsert(batch_id, materialize(statuses), "order_id")

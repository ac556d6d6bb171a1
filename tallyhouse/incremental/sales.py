"""Incremental loads of new sales into the fact table and the customer totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import union_all
from tallyhouse.incremental.arrivals import WaitingRoom
from tallyhouse.incremental.keyed_log import KeyRangeLog
from tallyhouse.operators.ordering import add_row_number, rank_descending
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.scratch import materialize, temporary_intermediates
from tallyhouse.sources.store import TableStore
from tallyhouse.star.derived import SALES_KEY_ORDER
from tallyhouse.star.pricing import (
    BOOKED_AMOUNTS,
    SALES_LINE_COLUMNS,
    with_usd_amounts,
    with_fx_rate,
)


class AppendOnlySalesFact:
    """An append-only sales fact table, partitioned by year, with stable surrogate keys.

    It references customers, territories and products by natural key, which no refresh changes.
    """

    def __init__(self, store: TableStore) -> None:
        self.table = BatchTable(store, "fact_sales_loaded")
        self.arrivals = WaitingRoom(store, "fact_sales_loaded")

    @temporary_intermediates()
    def load(
        self, batch_id: int, orders: DataFrame, lines: DataFrame, rates: DataFrame
    ) -> None:
        """Append lines matched to an order in this batch, continuing ``sales_key`` without gaps."""
        if self.table.has(batch_id):
            return
        matched_lines = self.arrivals.admit(batch_id, orders, lines)
        max_key = sum(
            labels["rows"] for labels in self.table.labels_before(batch_id).values()
        )
        numbered_lines = add_row_number(matched_lines, SALES_KEY_ORDER, "number")
        fact_rows = with_usd_amounts(with_fx_rate(numbered_lines, rates)).select(
            (F.col("number") + max_key).alias("sales_key"),
            "line_number",
            *SALES_LINE_COLUMNS,
            F.year("order_date").alias("year"),
            F.lit(batch_id).alias("load_batch"),
            (F.col("line_batch") < batch_id).alias("waited"),
        )
        self.table.append(
            batch_id, fact_rows, ["year"], labels={"rows": matched_lines.count()}
        )


class RunningCustomerTotals:
    """Customer mart totals and ranks, maintained without rescanning historical sales."""

    def __init__(self, store: TableStore) -> None:
        self.table = BatchTable(store, "gold_customer_totals")
        self.arrivals = WaitingRoom(store, "gold_customer_totals")
        self._counted_orders = KeyRangeLog(
            store, "gold_customer_totals_counted_orders", "order_id"
        )

    @temporary_intermediates()
    def apply(
        self, batch_id: int, orders: DataFrame, lines: DataFrame, rates: DataFrame
    ) -> None:
        """Add lines matched to an order in this batch to the totals, then re-rank customers."""
        if self.table.has(batch_id):
            return
        amounts = lines.select("line_id", "order_id", "quantity", *BOOKED_AMOUNTS)
        matched_lines = self.arrivals.admit(batch_id, orders, amounts)
        new_lines = with_usd_amounts(with_fx_rate(matched_lines, rates)).selectExpr(
            "customer_id",
            "extended_price_usd AS total_revenue_usd",
            "gross_profit_usd AS total_gross_profit_usd",
            "1L AS total_lines",
            "order_date AS last_order_date",
            f"{batch_id} AS last_batch",
        )
        new_orders = self._count_once(batch_id, matched_lines).withColumn(
            "total_orders", F.lit(1)
        )
        sum_columns = (
            "total_revenue_usd",
            "total_gross_profit_usd",
            "total_lines",
            "total_orders",
        )
        totals = (
            union_all(
                [self.table.before(batch_id, like=new_lines), new_lines, new_orders]
            )
            .groupBy("customer_id")
            .agg(
                *(F.sum(name).alias(name) for name in sum_columns),
                *(
                    F.max(name).alias(name)
                    for name in ("last_order_date", "last_batch")
                ),
            )
        )
        ranked = rank_descending(
            materialize(totals), "total_revenue_usd", "customer_rank"
        )
        self.table.replace(batch_id, ranked)

    def _count_once(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Record and return the orders in ``lines`` that no earlier batch has counted."""
        self._counted_orders.append_unseen(
            batch_id, lines.select("order_id", "customer_id")
        )
        return self._counted_orders.table.written_by(batch_id)

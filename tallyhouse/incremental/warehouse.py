"""Incremental refresh of the star schema and marts from batches of new and changed rows.

The unit of change is a whole order. An order is affected if the batch contains one of its lines or
versions, or if its customer arrives late or changes market. Only the affected fact rows are
recomputed. The delta is applied to the stored totals, from which the marts are rebuilt.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import conform_to_schema, union_all
from tallyhouse.incremental.keyed_log import KeyRangeLog
from tallyhouse.incremental.running_totals import RunningTotals, update_totals
from tallyhouse.incremental.upserts import (
    INITIAL_BATCH_ID,
    CurrentCustomers,
    CurrentOrders,
)
from tallyhouse.marts.sales_marts import SalesMarts
from tallyhouse.marts.schemas import MART_TABLES
from tallyhouse.marts.totals import REVENUE
from tallyhouse.operators.joins import KeySet
from tallyhouse.plans.gold import overwrite_marts
from tallyhouse.plans.warehouse import Run, Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.settings import RunSettings
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.exports import OverlayTableSource, TableSource
from tallyhouse.sources.files import Journal
from tallyhouse.sources.scratch import materialize, temporary_intermediates
from tallyhouse.sources.store import TableStore
from tallyhouse.star.derived import DerivedStar
from tallyhouse.star.pricing import sales_lines
from tallyhouse.star.schemas import FACT, PARTITION_COLUMNS, STAR_TABLES, star_schema
from tallyhouse.star.segments import segment_customers
from tallyhouse.star.stored import StoredStar

ORDERS = "raw_sales_orders"
LINES = "raw_sales_order_lines"
ORDER_UPDATES = "raw_order_updates"
CUSTOMER_UPDATES = "raw_customer_updates"
INCREMENTAL_TABLES = (ORDERS, LINES, ORDER_UPDATES, CUSTOMER_UPDATES)

_CUSTOMER_DIM_TABLE = "dim_customer"


class IncrementalWarehouse:
    """Applies batches, with IDs increasing from 1, to the Silver and Gold layers of a warehouse.

    After each batch the tables match a full refresh from all lines and the latest orders and
    customers, except that rows keep their original surrogate keys. Every step starts from the
    pre-batch snapshot of the tables, so an interrupted batch is safe to retry.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        static_source: TableSource,
        settings: RunSettings | None = None,
    ) -> None:
        """``static_source`` provides the non-incremental raw tables and the initial customers."""
        self._silver = warehouse.silver
        self._gold = warehouse.gold
        self._known = static_source
        self._settings = settings or RunSettings()
        state_store = TableStore(warehouse.spark, f"{warehouse.root}/state")
        self._finished = Journal(warehouse.spark, state_store.path("_finished"))
        self._orders = CurrentOrders(state_store)
        self._customers = CurrentCustomers(state_store, StoredStar(self._silver))
        self._lines = KeyRangeLog(state_store, "order_lines", "order_id")
        self._revenues = BatchTable(state_store, "customer_revenues")
        self._totals = RunningTotals(state_store, self._silver, self._settings)
        self._fact = BatchTable(self._silver, FACT)

    @temporary_intermediates()
    def apply(self, batch_id: int, batch_source: TableSource) -> None:
        """Process the ``INCREMENTAL_TABLES`` of one batch, unless it has already completed."""
        if self._finished.read(batch_id) is not None:
            return
        run = Run(self._settings, run_id=f"batch-{batch_id}")
        spark = batch_source.spark
        if not self._orders.table.has(INITIAL_BATCH_ID):
            self._first_load(batch_source, run)
        order_versions = union_all(
            [batch_source.read(ORDER_UPDATES), batch_source.read(ORDERS)]
        )
        customer_updates = batch_source.read(CUSTOMER_UPDATES)
        merge_jobs = [
            partial(self._orders.merge, batch_id, order_versions),
            partial(
                self._customers.merge, batch_id, customer_updates, self._settings.run_at
            ),
            partial(self._lines.append, batch_id, batch_source.read(LINES)),
        ]
        run_concurrently(spark, merge_jobs)

        if self._fact.labels_before(batch_id):
            before, after = self._changed_orders(batch_id, batch_source)
            self._update_segments(batch_id, _revenues(before), _revenues(after))
            self._update_sales(batch_id, before, after, batch_source.read(LINES))
        else:
            self._store_first_sales(batch_id, batch_source.read(LINES))
        marts = SalesMarts(StoredStar(self._silver), self._settings, self._totals)
        overwrite_marts(marts, self._gold, run, run.unfinished(self._gold, MART_TABLES))
        self._finished.write(batch_id, {})

    def _first_load(self, batch_source: TableSource, run: Run) -> None:
        if self._silver.labels(FACT) is not None:
            raise ValueError(
                "this warehouse was built by a full refresh; choose a new root"
            )
        star = StoredStar(self._silver)
        derived = DerivedStar(self._known, self._settings, keys_from=star)
        for name in run.unfinished(
            self._silver, STAR_TABLES[: STAR_TABLES.index(_CUSTOMER_DIM_TABLE)]
        ):
            star.replace(name, derived, run.labels)
        self._customers.load(self._known.read("raw_customers"), self._settings.run_at)
        self._orders.load(batch_source.read(ORDERS).limit(0))

    def _store_first_sales(self, batch_id: int, lines: DataFrame) -> None:
        """Load the first batch in one write, as it is the entire history and replaces no rows."""
        raw = OverlayTableSource(
            self._known, **{ORDERS: self._orders.table.after(batch_id), LINES: lines}
        )
        revenues = _revenues(raw)
        self._update_segments(batch_id, revenues.limit(0), revenues)
        if not self._fact.has(batch_id):
            star = DerivedStar(raw, self._settings, keys_from=StoredStar(self._silver))
            self._fact.append(batch_id, star.table(FACT), PARTITION_COLUMNS[FACT])
        sales = self._fact.after(batch_id)
        self._totals.apply(batch_id, sales.limit(0), sales)

    def _changed_orders(
        self, batch_id: int, batch_source: TableSource
    ) -> tuple[TableSource, TableSource]:
        """Return the raw tables before and after the batch, filtered to the affected orders."""
        orders = self._orders.table.after(batch_id)
        sources = [batch_source.read(name) for name in (ORDERS, ORDER_UPDATES, LINES)]
        sources.append(self._moved_customers(batch_id, batch_source).matching(orders))
        order_ids = materialize(
            union_all(df.select("order_id") for df in sources).distinct()
        )
        changed_keys = KeySet.of(order_ids, "order_id")
        new_lines = batch_source.read(LINES)
        snapshots = [
            changed_keys.matching(
                self._orders.table.before(batch_id, like=orders)
            ).drop("notes"),
            changed_keys.matching(orders).drop("notes"),
            self._lines.near(batch_id, order_ids, like=new_lines),
        ]
        old_orders, new_orders, old_lines = run_concurrently(
            batch_source.spark, [partial(materialize, df) for df in snapshots]
        )
        return (
            OverlayTableSource(self._known, **{ORDERS: old_orders, LINES: old_lines}),
            OverlayTableSource(
                self._known,
                **{ORDERS: new_orders, LINES: old_lines.unionByName(new_lines)},
            ),
        )

    def _moved_customers(self, batch_id: int, batch_source: TableSource) -> KeySet:
        """Return the customers whose sales get a different customer key or market in this batch."""
        updated_keys = KeySet.of(batch_source.read(CUSTOMER_UPDATES), "customer_id")
        current = self._customers.table.after(batch_id)
        new_markets, old_markets = (
            updated_keys.matching(snapshot).select("customer_id", "is_domestic")
            for snapshot in (
                current,
                self._customers.table.before(batch_id, like=current),
            )
        )
        return KeySet.of(materialize(new_markets.subtract(old_markets)), "customer_id")

    def _update_segments(
        self, batch_id: int, removed: DataFrame, added: DataFrame
    ) -> None:
        """Recompute all customer segments, since any sale can shift the thresholds."""
        update_totals(self._revenues, batch_id, removed, added, ["customer_id"])
        segments = segment_customers(
            self._revenues.after(batch_id).select("customer_id", REVENUE)
        )
        dim_rows = self._customers.table.after(batch_id).join(
            segments.customers, "customer_id", "left"
        )
        BatchTable(self._silver, _CUSTOMER_DIM_TABLE).replace(
            batch_id, conform_to_schema(dim_rows, star_schema(_CUSTOMER_DIM_TABLE))
        )

    def _update_sales(
        self,
        batch_id: int,
        before: TableSource,
        after: TableSource,
        new_lines: DataFrame,
    ) -> None:
        star = StoredStar(self._silver)

        def build_fact_rows(lines: DataFrame, *columns: str) -> DataFrame:
            raw = OverlayTableSource(after, **{LINES: lines})
            return DerivedStar(raw, self._settings, keys_from=star).table(
                FACT, *columns
            )

        old_lines = before.read(LINES)
        existing_order_keys = KeySet.of(before.read(ORDERS), "order_id")
        inserted = build_fact_rows(
            new_lines.unionByName(existing_order_keys.others(old_lines))
        )
        stored = self._fact.before(batch_id, like=inserted)
        ((max_key,),) = stored.agg(F.zeroifnull(F.max("sales_key"))).collect()
        inserted = inserted.withColumn("sales_key", F.col("sales_key") + max_key)
        removed = materialize(existing_order_keys.matching(stored))
        # Rows sharing a line_id are exact duplicates, so each stored key joins to one new version.
        versions = build_fact_rows(old_lines.distinct(), *star_schema(FACT).names[1:])
        restated = removed.select("sales_key", "line_id").join(versions, "line_id")
        added = materialize(inserted.unionByName(restated))
        self._fact.upsert(batch_id, added, "order_id", PARTITION_COLUMNS[FACT])
        self._totals.apply(batch_id, removed, added)


def _revenues(raw: TableSource) -> DataFrame:
    return (
        sales_lines(raw, keep_orphans=True)
        .groupBy("customer_id")
        .agg(
            F.sum("extended_price_usd").alias(REVENUE),
            F.count("extended_price_usd").alias(f"{REVENUE}_terms"),
            F.count("*").alias("total_lines"),
        )
    )

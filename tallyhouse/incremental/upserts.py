"""Upserts of incremental order and customer exports into their stored tables.

Updates are full row versions and may be duplicated, out of order or split across any batches.
Each stored row tracks its version, so a stale update never overwrites a newer one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.incremental.versions import (
    get_latest_versions,
    resolve_duplicate_keys,
    get_applicable_updates,
)
from tallyhouse.operators.ordering import add_row_number
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.scratch import materialize, temporary_intermediates
from tallyhouse.sources.store import TableStore
from tallyhouse.star.derived import with_contact_details
from tallyhouse.star.lookups import HOME_TERRITORY
from tallyhouse.star.schemas import star_schema
from tallyhouse.star.stored import Star

INITIAL_BATCH_ID = 0


class CurrentOrders:
    """The latest version of each order, with its ``update_id`` and merge ``outcome``."""

    def __init__(self, store: TableStore) -> None:
        self.table = BatchTable(store, "current_sales_orders")

    def load(self, orders: DataFrame) -> None:
        """Load the initial full export."""
        metadata_columns = {
            "update_id": F.lit(None).cast("bigint"),
            "outcome": F.lit("kept"),
        }
        self.table.replace(INITIAL_BATCH_ID, orders.withColumns(metadata_columns))

    @temporary_intermediates()
    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert a batch: insert new orders and replace those that have a newer version."""
        if self.table.has(batch_id):
            return
        current = self.table.read()
        if current.isEmpty():
            latest = resolve_duplicate_keys(
                updates, "order_id", lambda df: get_latest_versions(df, "order_id")
            )
            inserted = latest.withColumn("outcome", F.lit("inserted"))
            self.table.append(batch_id, inserted.select(*current.columns))
            return
        stored = current.select("order_id", "created_at", "update_id", "outcome")
        outcome = F.when(F.col("stored.outcome") != "inserted", "updated").otherwise(
            "inserted"
        )
        upserts = get_applicable_updates(updates, stored, "order_id").withColumn(
            "outcome", outcome
        )
        self.table.upsert(batch_id, materialize(upserts.drop("stored")), "order_id")


class CurrentCustomers:
    """A customer dimension with stable surrogate keys, so existing fact rows stay valid.

    It has all ``dim_customer`` columns except the segment, which is derived from sales.
    """

    def __init__(self, store: TableStore, star: Star) -> None:
        """Territories are looked up in ``star``."""
        self.table = BatchTable(store, "dim_customer_current")
        self._star = star

    def load(self, customers: DataFrame, run_at: datetime) -> None:
        """Load the initial full export, assigning keys from 1 by ascending ``customer_id``."""
        keyed = add_row_number(customers, ["customer_id"], "customer_key")
        versioned = keyed.withColumn("update_id", F.lit(None).cast("bigint"))
        inserted = _add_audit_columns(versioned, INITIAL_BATCH_ID, run_at)
        self.table.replace(INITIAL_BATCH_ID, self._dimension_rows(inserted, run_at))

    @temporary_intermediates()
    def merge(self, batch_id: int, updates: DataFrame, run_at: datetime) -> None:
        """Upsert a batch of updates. New customers get the next surrogate keys, by ascending ID.

        Only upserted rows get a new ``dw_updated_at``; ``dw_created_at`` never changes.
        """
        if self.table.has(batch_id):
            return
        immutable_columns = ("customer_key", "added_in_batch", "dw_created_at")
        stored = self.table.read().selectExpr(
            "customer_id", "version_at AS created_at", "update_id", *immutable_columns
        )
        ((max_key,),) = stored.agg(F.zeroifnull(F.max("customer_key"))).collect()
        upserts = materialize(get_applicable_updates(updates, stored, "customer_id"))

        is_new = F.col("stored").isNull()
        updated = upserts.where(~is_new).withColumns(
            {c: F.col("stored")[c] for c in immutable_columns}
        )
        numbered = add_row_number(
            upserts.where(is_new), ["customer_id"], "customer_key"
        )
        inserted = numbered.withColumn("customer_key", F.col("customer_key") + max_key)
        dim_rows = self._dimension_rows(
            updated.unionByName(_add_audit_columns(inserted, batch_id, run_at)), run_at
        )
        self.table.upsert(batch_id, materialize(dim_rows), "customer_id")

    def _dimension_rows(self, versions: DataFrame, run_at: datetime) -> DataFrame:
        timestamped = with_contact_details(versions).withColumns(
            {"version_at": F.col("created_at"), "dw_updated_at": F.lit(run_at)}
        )
        columns = [
            name
            for name in star_schema("dim_customer").names
            if name != "customer_segment"
        ]
        with_territory = HOME_TERRITORY.apply(timestamped, self._star, columns)
        return with_territory.select(
            *columns, "version_at", "update_id", "added_in_batch"
        )


def _add_audit_columns(
    customers: DataFrame, batch_id: int, run_at: datetime
) -> DataFrame:
    return customers.withColumns(
        {"added_in_batch": F.lit(batch_id), "dw_created_at": F.lit(run_at)}
    )

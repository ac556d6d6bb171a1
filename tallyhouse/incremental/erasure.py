"""Erasure of inactive customers' PII from stored tables, including historical versions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import create_literal_df, union_all
from tallyhouse.incremental.versions import get_latest_versions
from tallyhouse.operators.joins import KeySet
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, temporary_intermediates
from tallyhouse.sources.store import Store, TableStore

_CUSTOMER_PII_COLUMNS = (
    "contact_first",
    "contact_last",
    "contact_email",
    "phone",
    "address_line1",
)
_ORDER_PII_COLUMNS = ("ship_address_line1", "notes")

# Table name -> (key column linking its rows to a customer, PII columns to erase).
PII_COLUMNS_BY_TABLE = {
    "raw_customers": ("customer_id", _CUSTOMER_PII_COLUMNS),
    "raw_customer_updates": ("customer_id", _CUSTOMER_PII_COLUMNS),
    "raw_sales_orders": ("order_id", _ORDER_PII_COLUMNS),
    "raw_order_updates": ("order_id", _ORDER_PII_COLUMNS),
    "dim_customer": (
        "customer_id",
        ("contact_name", "contact_email", "phone", "full_address"),
    ),
}

_REPORT_SCHEMA = (
    "table_name string, column_name string, row_count bigint, customer_rows bigint, "
    "erased_values bigint, remaining_values bigint"
)


class PiiEraser:
    """Nulls the columns in ``PII_COLUMNS_BY_TABLE`` for customers whose latest version is inactive.

    All versions of an order belong to a customer if any version references that customer. Erased
    data is first written to a staging table, which then overwrites the target. A complete copy
    always exists, so an interrupted erasure can be rerun, and no unerased files remain afterwards.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._drafts = TableStore(warehouse.spark, f"{warehouse.root}/_erasure")

    def layer_of(self, table: str) -> Store:
        """Return the warehouse layer that stores ``table``."""
        return (
            self._warehouse.bronze
            if table.startswith("raw_")
            else self._warehouse.silver
        )

    def recover(self) -> None:
        """Publish any staging tables left by an interrupted erasure."""
        for table in PII_COLUMNS_BY_TABLE:
            if self._drafts.labels(table):
                self._publish(table)

    @temporary_intermediates()
    def run(self) -> DataFrame:
        """Erase PII and return this run's erased and remaining value counts by table and column."""
        self.recover()
        customers = self._versions("raw_customers", "raw_customer_updates")
        latest_customers = get_latest_versions(
            customers["customer_id", "is_active", "created_at", "update_id"],
            "customer_id",
        )
        inactive_ids = KeySet.of(
            materialize(latest_customers.where("NOT is_active")), "customer_id"
        )
        orders = inactive_ids.matching(
            self._versions("raw_sales_orders", "raw_order_updates")
        )
        order_ids = KeySet.of(
            materialize(orders.select("order_id").distinct()), "order_id"
        )
        ids_by_key = {"customer_id": inactive_ids, "order_id": order_ids}
        spark = self._warehouse.spark
        jobs = [
            partial(self._erase, table, ids_by_key[key])
            for table, (key, _) in PII_COLUMNS_BY_TABLE.items()
        ]
        return create_literal_df(
            spark, sum(run_concurrently(spark, jobs), []), _REPORT_SCHEMA
        )

    def _versions(self, *tables: str) -> DataFrame:
        return union_all(map(self._warehouse.bronze.read, tables))

    def _erase(self, table: str, ids: KeySet) -> list[dict]:
        layer, (_, pii_columns) = self.layer_of(table), PII_COLUMNS_BY_TABLE[table]
        redacted = {
            name: F.when(~F.col("is_theirs"), F.col(name)) for name in pii_columns
        }

        def collect_counts() -> dict[str, int]:
            counts = ids.flagged(layer.read(table), "is_theirs").agg(
                F.count("*").alias("row_count"),
                F.count_if("is_theirs").alias("customer_rows"),
                F.count(F.when(F.col("is_theirs"), F.coalesce(*pii_columns))).alias(
                    "to_erase"
                ),
                *(F.count(name).alias(name) for name in pii_columns),
            )
            return counts.first().asDict()

        counts_before = counts_after = collect_counts()
        if counts_before["to_erase"]:
            df = (
                ids.flagged(layer.read(table), "is_theirs")
                .withColumns(redacted)
                .drop("is_theirs")
            )
            self._drafts.replace(
                table, df, labels=layer.labels(table) | {"erased": "true"}
            )
            self._publish(table)
            counts_after = collect_counts()
        return [
            {
                "table_name": table,
                "column_name": name,
                "row_count": counts_after["row_count"],
                "customer_rows": counts_after["customer_rows"],
                "erased_values": counts_before[name] - counts_after[name],
                "remaining_values": counts_after[name],
            }
            for name in pii_columns
        ]

    def _publish(self, table: str) -> None:
        staged_df = self._drafts.read(table)
        self.layer_of(table).replace(
            table, staged_df, labels=self._drafts.labels(table)
        )
        # Clear the staging table and its labels so it retains no PII a later erasure would miss.
        self._drafts.replace(table, staged_df.sparkSession.range(0))

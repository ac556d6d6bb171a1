"""Entry points that each run one incremental job on a directory of raw exports.

Exports are split into batches by ``created_at``. Tables are written under ``root``, or a new
scratch directory, and the results are read back from them. When rerun with the same ``root``, a
job resumes after its last completed batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.frames import present, union_all
from tallyhouse.functions.money import sum_stored
from tallyhouse.incremental import history, restatement
from tallyhouse.incremental.arrivals import split_by_arrival
from tallyhouse.incremental.erasure import PII_COLUMNS_BY_TABLE, PiiEraser
from tallyhouse.incremental.sales import AppendOnlySalesFact, RunningCustomerTotals
from tallyhouse.incremental.upserts import CurrentCustomers, CurrentOrders
from tallyhouse.incremental.versions import get_corrected_tables, get_original_tables
from tallyhouse.incremental.warehouse import INCREMENTAL_TABLES, IncrementalWarehouse
from tallyhouse.plans.silver import store_star
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.differences import check_differences, sales_differences
from tallyhouse.session import run_concurrently
from tallyhouse.settings import RunSettings
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.exports import Exports, OverlayTableSource, TableSource
from tallyhouse.sources.scratch import materialize, temporary_intermediates
from tallyhouse.sources.store import TableStore
from tallyhouse.star.derived import DerivedStar
from tallyhouse.star.pricing import daily_rates, join_order_headers
from tallyhouse.star.schemas import FACT
from tallyhouse.star.stored import StoredStar

DIFFERENCES_TABLE = "sales_differences"
HISTORY_TABLE = "dim_customer_history"
SALES_CUTOFFS = (date(2024, 7, 1), date(2024, 10, 1))
CUSTOMER_CUTOFFS = (date(2024, 1, 1),)
WAREHOUSE_CUTOFFS = (date(2024, 10, 1), date(2025, 1, 1))

# The grouping column for each table's control totals.
_CONTROL_LABEL_COLUMNS = {
    FACT: "order_status",
    "gold_sales_by_customer": "customer_segment",
    "gold_sales_by_product": "product_code",
    "gold_sales_by_territory": "territory_name",
    "gold_sales_by_month": "year_month",
    "gold_product_category_performance": "category_name",
    "gold_international_vs_domestic": "segment",
}


def orders_upsert(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Load the orders, then upsert changed and late-arriving headers from later exports."""
    raw = Exports(spark, source_dir)
    orders = CurrentOrders(TableStore(spark, root))
    orders.load(raw.read("raw_sales_orders"))
    orders.merge(1, raw.read("raw_order_updates"))
    return orders.table.read()


def dim_customer_upsert(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Load the customer dimension and upsert two batches of updates, preserving surrogate keys."""
    raw = Exports(spark, source_dir)
    customers = CurrentCustomers(TableStore(spark, root), DerivedStar(raw))
    customers.load(raw.read("raw_customers"), RunSettings().run_at)
    batches = split_by_arrival(raw.read("raw_customer_updates"), CUSTOMER_CUTOFFS)
    for batch_id, updates in enumerate(batches, start=1):
        customers.merge(batch_id, updates, RunSettings().run_at)
    id_columns = ("customer_key", "customer_id", "company_name", "contact_name")
    location_columns = ("full_address", "country_code", "territory_key", "is_domestic")
    status_columns = ("is_active", "version_at", "added_in_batch")
    return present(
        customers.table.read().select(*id_columns, *location_columns, *status_columns)
    )


def dim_customer_history(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's name, territory and active flag."""
    store = TableStore(spark, root)
    with temporary_intermediates():
        store.replace(HISTORY_TABLE, _load_customer_history(Exports(spark, source_dir)))
    return store.read(HISTORY_TABLE)


def revenue_by_historic_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute revenue by customer territory as of the order date, and how much has since moved."""
    raw = Exports(spark, source_dir)
    orders = raw.read("raw_sales_orders")
    lines = raw.read("raw_sales_order_lines")
    rates = daily_rates(raw.read("raw_exchange_rates"))
    history_df = materialize(_load_customer_history(raw))
    return present(
        history.compute_revenue_by_historical_territory(
            orders, lines, rates, history_df
        )
    )


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the frequency and duration of order status transitions, including reversals."""
    raw = Exports(spark, source_dir)
    orders = raw.read("raw_sales_orders")
    updates = raw.read("raw_order_updates")
    return present(history.summarize_status_transitions(orders, updates))


def fact_incremental_load(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Append sales to the fact table in three batches, buffering lines with no order header."""
    raw = Exports(spark, source_dir)
    fact = AppendOnlySalesFact(TableStore(spark, root))
    rates = daily_rates(raw.read("raw_exchange_rates"))
    for batch_id, orders, lines in _split_sales_batches(raw):
        fact.load(batch_id, orders, lines, rates)
    id_columns = ("sales_key", "line_id", "order_id", "line_number", "year")
    amount_columns = ("extended_price_usd", "gross_profit_usd")
    return present(
        fact.table.read().select(*id_columns, *amount_columns, "load_batch", "waited")
    )


def gold_incremental_refresh(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update stored customer totals and ranks over three batches of sales."""
    raw = Exports(spark, source_dir)
    totals = RunningCustomerTotals(TableStore(spark, root))
    rates = daily_rates(raw.read("raw_exchange_rates"))
    for batch_id, orders, lines in _split_sales_batches(raw):
        totals.apply(batch_id, orders, lines, rates)
    return present(totals.table.read())


def fact_year_restatement(
    spark: SparkSession, source_dir: str, root: str | None = None, year: int = 2024
) -> DataFrame:
    """Write sales at the original exchange rates, then restate one year at the corrected rates."""
    raw = Exports(spark, source_dir)
    store = TableStore(spark, root)
    lines = join_order_headers(
        raw.read("raw_sales_order_lines"), raw.read("raw_sales_orders")
    )
    rates = raw.read("raw_exchange_rates")
    restatement.write_booked_sales(store, lines, daily_rates(rates, corrected=False))
    restatement.restate_year(store, year, daily_rates(rates))
    return present(restatement.summarize_restatement(store))


def warehouse_incremental_refresh(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the star schema and marts in three incremental batches and return control totals."""
    raw = Exports(spark, source_dir)
    warehouse = Warehouse(spark, root, namespaces=())
    loader = IncrementalWarehouse(warehouse, raw)
    control_totals = BatchTable(TableStore(spark, warehouse.root), "control_totals")
    splits = (
        split_by_arrival(raw.read(name), WAREHOUSE_CUTOFFS)
        for name in INCREMENTAL_TABLES
    )
    for batch_id, batch_dfs in enumerate(zip(*splits), start=1):
        loader.apply(
            batch_id,
            OverlayTableSource(raw, **dict(zip(INCREMENTAL_TABLES, batch_dfs))),
        )
        control_totals.append(batch_id, _compute_control_totals(warehouse, batch_id))
    return present(control_totals.read().withColumnRenamed("after_batch", "batch"))


def refresh_diff(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Return the fact rows changed by rate corrections, deduplication and record updates."""
    raw = Exports(spark, source_dir)
    store = TableStore(spark, root)
    old, new = (
        StoredStar(TableStore(spark, store.path(name))) for name in ("old", "new")
    )
    build_jobs = [
        partial(store_star, get_original_tables(raw), old.store),
        lambda: store_star(get_corrected_tables(raw), new.store),
    ]
    with temporary_intermediates():
        run_concurrently(spark, build_jobs)
        store.replace(DIFFERENCES_TABLE, sales_differences(old, new))
    check_differences(store.read(DIFFERENCES_TABLE), old, new)
    return present(store.read(DIFFERENCES_TABLE))


def customer_data_erasure(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Load the tables that contain PII, then erase the PII of inactive customers."""
    raw = Exports(spark, source_dir)
    eraser = PiiEraser(Warehouse(spark, root))
    eraser.recover()

    def load_if_missing(name: str) -> None:
        layer = eraser.layer_of(name)
        if layer.labels(name) is None:
            df = (
                raw.read(name)
                if name.startswith("raw_")
                else DerivedStar(raw).table(name)
            )
            layer.replace(name, df)

    with temporary_intermediates():
        run_concurrently(
            spark, [partial(load_if_missing, name) for name in PII_COLUMNS_BY_TABLE]
        )
    return eraser.run()


def _compute_control_totals(warehouse: Warehouse, batch_id: int) -> DataFrame:
    def aggregate_table(name: str, label_column: str) -> DataFrame:
        df = (warehouse.silver if name == FACT else warehouse.gold).read(name)
        revenue = F.col("extended_price_usd" if name == FACT else "total_revenue_usd")
        return df.groupBy(
            F.lit(batch_id).alias("after_batch"),
            F.lit(name).alias("table_name"),
            F.col(label_column).alias("label"),
        ).agg(F.count("*").alias("row_count"), sum_stored(revenue).alias("revenue_usd"))

    return union_all(
        aggregate_table(name, col) for name, col in _CONTROL_LABEL_COLUMNS.items()
    )


def _load_customer_history(raw: TableSource) -> DataFrame:
    return history.build_customer_history(
        raw.read("raw_customers"), raw.read("raw_customer_updates")
    )


def _split_sales_batches(
    raw: TableSource,
) -> Iterator[tuple[int, DataFrame, DataFrame]]:
    order_batches = split_by_arrival(raw.read("raw_sales_orders"), SALES_CUTOFFS)
    line_batches = split_by_arrival(raw.read("raw_sales_order_lines"), SALES_CUTOFFS)
    return zip(range(1, len(order_batches) + 1), order_batches, line_batches)

"""Tests for incremental refresh, customer data erasure and diffs between two warehouse builds."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.functions.frames import present
from tallyhouse.incremental import queries
from tallyhouse.incremental.running_totals import RunningTotals
from tallyhouse.incremental.warehouse import LINES, ORDERS, IncrementalWarehouse
from tallyhouse.marts.schemas import MART_TABLES
from tallyhouse.metrics.model import SemanticModel
from tallyhouse.metrics.request import Request
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import store
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.exports import Exports
from tallyhouse.star.schemas import FACT
from tallyhouse.star.stored import StoredStar
from tests.comparison import (
    assert_tables_equal,
    row_multiset,
    query_reference_rows,
    load_reference_table,
    rows_by_key,
)
from tests.exports import make_rows, generate_random_tables
from tests.small_firm import SMALL_FIRM


def get_tables_as_of(tables, cutoff):
    """Return full refresh inputs: all lines and the latest record versions before the cutoff."""

    def get_rows_before_cutoff(table_name):
        return [row for row in tables[table_name] if row["created_at"] < cutoff]

    def get_latest_records(key, versions):
        ordered = sorted(
            versions, key=lambda row: (row["created_at"], row.get("update_id", -1))
        )
        return list({row[key]: row for row in ordered}.values())

    return tables | {
        LINES: get_rows_before_cutoff(LINES),
        ORDERS: get_latest_records(
            "order_id",
            get_rows_before_cutoff(ORDERS)
            + get_rows_before_cutoff("raw_order_updates"),
        ),
        "raw_customers": get_latest_records(
            "customer_id",
            tables["raw_customers"] + get_rows_before_cutoff("raw_customer_updates"),
        ),
    }


def test_incremental_refresh_matches_full_refresh_after_interruption(
    spark, make_exports, tmp_path
):
    tables = generate_random_tables(seed=1)
    exports_dir = make_exports(**tables)
    original_apply = RunningTotals.apply

    def fail_on_second_batch(totals, batch, removed, added):
        if batch == 2:
            raise InterruptedError
        original_apply(totals, batch, removed, added)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunningTotals, "apply", fail_on_second_batch)
        queries.warehouse_incremental_refresh(spark, exports_dir, str(tmp_path))
    control_totals = queries.warehouse_incremental_refresh(
        spark, exports_dir, str(tmp_path)
    ).collect()

    warehouse = Warehouse(spark, str(tmp_path))
    keys = set()
    for batch, cutoff in enumerate(
        [datetime(2024, 10, 1), datetime(2025, 1, 1), datetime.max], 1
    ):
        snapshot_dir = make_exports(**get_tables_as_of(tables, cutoff))
        fact = present(BatchTable(warehouse.silver, FACT).after(batch)).toArrow()
        surrogate_keys = ["sales_key", "customer_key"]
        assert_tables_equal(
            fact.drop(surrogate_keys),
            load_reference_table(snapshot_dir, FACT).drop(surrogate_keys),
        )
        assert sorted(fact["sales_key"].to_pylist()) == list(range(1, len(fact) + 1))
        previous_keys = keys
        keys = set(zip(fact["sales_key"].to_pylist(), fact["line_id"].to_pylist()))
        assert previous_keys < keys
        segment_totals_sql = """
            SELECT customer_segment, count(*), sum(total_revenue_usd::DECIMAL(28, 2))::DOUBLE
            FROM gold_sales_by_customer GROUP BY 1"""
        assert {
            row[2:]
            for row in control_totals
            if row[:2] == (batch, "gold_sales_by_customer")
        } == {
            tuple(row.values())
            for row in query_reference_rows(snapshot_dir, segment_totals_sql)
        }
    for mart in MART_TABLES:
        actual = present(warehouse.gold.read(mart)).drop("customer_key").toArrow()
        assert_tables_equal(
            actual, load_reference_table(snapshot_dir, mart).select(actual.column_names)
        )


def test_reports_reflect_each_batch_and_replay_is_idempotent(
    spark, firm_dir, make_exports
):
    warehouse = Warehouse(spark)
    initial_exports = Exports(spark, firm_dir)
    incremental_warehouse = IncrementalWarehouse(warehouse, initial_exports)

    def get_total_revenue():
        model = SemanticModel(StoredStar(warehouse.silver))
        return model.answer(Request(["total_revenue"])).first()[0]

    incremental_warehouse.apply(1, initial_exports)
    assert get_total_revenue() == 2107
    # The orphan line's order arrives as an update, and the only 2023 machine sale moves to 2024.
    updates = [(1, 404, "2023-02-02"), (2, 5, "2024-06-15")]
    updates_dir = make_exports(
        raw_order_updates=make_rows("update_id order_id order_date", *updates)
    )
    for _ in range(2):
        incremental_warehouse.apply(2, Exports(spark, updates_dir))
        assert get_total_revenue() == 4107
    lathe = rows_by_key(warehouse.gold.read("gold_sales_by_product"), "product_name")[
        "Lathe"
    ]
    assert (lathe.revenue_2023_usd, lathe.revenue_2024_usd) == (None, 500)


def test_fully_refreshed_warehouse_rejects_incremental_batches(
    spark, warehouse, firm_dir
):
    with pytest.raises(ValueError, match="full refresh"):
        IncrementalWarehouse(warehouse, Exports(spark, firm_dir)).apply(
            1, Exports(spark, firm_dir)
        )


def test_refresh_diff_reports_changes_and_ignores_renumbered_keys(spark, make_exports):
    cancelled_order = SMALL_FIRM[ORDERS][4]
    exports_dir = make_exports(
        **SMALL_FIRM,
        raw_customer_updates=make_rows("update_id customer_id", (1, 0)),
        raw_order_updates=[
            {**cancelled_order, "update_id": 1, "status": None, "customer_id": 3},
            {"update_id": 2, "order_id": 404},
        ],
    )
    assert set(row_multiset(queries.refresh_diff(spark, exports_dir))) == {
        (2, 2, 1, "", -400.0),
        (4, 1, 1, "extended_price_usd,gross_profit_usd,gross_margin_pct", -10.0),
        (8, 1, 1, "customer_key,order_status", 0.0),
        (14, 0, 1, "", 2000.0),
    }


@pytest.fixture(scope="module")
def contacts_dir(make_exports):
    """Synthetic contacts: customer 1 is deactivated, 2 is reactivated and 3 has a null status."""
    return make_exports(
        raw_customers=make_rows(
            "customer_id is_active phone",
            (1, True, "secret"),
            (2, False, "b"),
            (3, None, "c"),
        ),
        raw_customer_updates=make_rows(
            "update_id customer_id is_active phone",
            (1, 1, False, ""),
            (1, 1, False, ""),
            (2, 2, True, "b"),
        ),
        raw_sales_orders=make_rows(
            "order_id customer_id notes", (1, 2, "secret"), (2, 1, None), (3, 2, "kept")
        ),
        raw_order_updates=make_rows(
            "update_id order_id customer_id notes",
            (1, 1, 1, "secret"),
            (2, 2, None, "secret"),
        ),
    )


def read_parquet_contents(root):
    return {
        file: str(pq.read_table(file).to_pylist())
        for file in Path(root).rglob("*.parquet")
    }


def test_erasure_covers_all_versions_and_is_idempotent(spark, contacts_dir, tmp_path):
    report = queries.customer_data_erasure(spark, contacts_dir, str(tmp_path)).collect()
    assert len(report) == 18
    assert {
        row[0]: row[2:] for row in report if row.column_name in ("phone", "notes")
    } == {
        "raw_customers": (3, 1, 1, 2),
        "raw_customer_updates": (3, 2, 2, 1),
        "raw_sales_orders": (3, 2, 1, 1),
        "raw_order_updates": (2, 2, 2, 0),
        "dim_customer": (3, 1, 1, 2),
    }
    file_contents = read_parquet_contents(tmp_path)
    assert not any("secret" in content for content in file_contents.values())
    queries.customer_data_erasure(spark, contacts_dir, str(tmp_path))
    assert read_parquet_contents(tmp_path) == file_contents


def test_interrupted_erasure_resumes_without_losing_rows(
    spark, contacts_dir, make_exports, tmp_path
):
    original_write_record = store.write_record

    def fail_during_overwrite(spark, path, record):
        if f"bronze/{ORDERS}" in path and record["labels"]:
            raise InterruptedError
        original_write_record(spark, path, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "write_record", fail_during_overwrite)
        queries.customer_data_erasure(spark, contacts_dir, str(tmp_path))
    queries.customer_data_erasure(spark, make_exports(), str(tmp_path))
    orders_df = Warehouse(spark, str(tmp_path)).bronze.read(ORDERS)
    assert sorted(orders_df["order_id", "notes"].collect()) == [
        (1, None),
        (2, None),
        (3, "kept"),
    ]
    assert not any(
        "secret" in content for content in read_parquet_contents(tmp_path).values()
    )

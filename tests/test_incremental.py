"""Batches may be repeated, reordered or stopped halfway without changing the stored tables."""

from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.incremental import queries, restatement
from tallyhouse.incremental.arrivals import WaitingRoom, split_by_arrival
from tallyhouse.incremental.keyed_log import KeyRangeLog
from tallyhouse.incremental.upserts import CurrentCustomers, CurrentOrders
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.files import Journal
from tallyhouse.sources.store import TableStore
from tallyhouse.star.derived import DerivedStar
from tallyhouse.star.pricing import daily_rates, join_order_headers
from tests.comparison import assert_matches_definition, row_multiset, rows_by_key
from tests.exports import make_rows


@pytest.fixture
def raw(spark, scrambled_dir):
    return Exports(spark, scrambled_dir)


def test_a_row_recorded_at_a_cutoff_belongs_to_the_later_batch(spark):
    times = [datetime(2024, 6, 30, 23, 59, 59, 999_999), datetime(2024, 7, 1)]
    rows = spark.createDataFrame(
        [(time,) for time in times], "created_at timestamp_ntz"
    )
    batches = split_by_arrival(rows, [date(2024, 7, 1)])
    assert [batch.collect() for batch in batches] == [[(time,)] for time in times]


def test_a_batch_reads_only_earlier_batches_whose_keys_it_overlaps(spark):
    log = KeyRangeLog(TableStore(spark), "log", "id")
    for batch, ends in enumerate([(0, 10), (10, 20), (0, 0), (15, 30)]):
        log.append_unseen(batch, spark.range(*ends))
    assert row_multiset(log.table.read()) == row_multiset(spark.range(30))

    late = spark.range(8, 12)
    near = log.near(4, late, like=late)
    assert row_multiset(near) == row_multiset(late)
    assert {Path(file).parent.name for file in near.inputFiles()} == {
        "batch=0",
        "batch=1",
    }


def test_a_waiting_line_is_written_once_however_long_it_waits(spark, firm_dir):
    raw = Exports(spark, firm_dir)
    room = WaitingRoom(TableStore(spark), "job")
    orders = raw.read("raw_sales_orders")
    lines = raw.read("raw_sales_order_lines")
    deliveries = [
        ("order_id > 1", "true"),
        ("false", "false"),
        ("order_id = 1", "false"),
    ]
    completed = [
        room.admit(batch, orders.where(of_orders), lines.where(of_lines)).count()
        for batch, (of_orders, of_lines) in enumerate(deliveries)
    ]
    assert completed == [10, 0, 3]
    assert [room.waiting.table.written_by(batch).count() for batch in range(3)] == [
        4,
        0,
        0,
    ]
    assert [room.still_waiting(batch).count() for batch in range(3)] == [4, 4, 1]


def test_order_updates_may_come_in_any_batches_and_again(spark, raw, scrambled_dir):
    orders = CurrentOrders(TableStore(spark))
    updates = raw.read("raw_order_updates")
    orders.load(raw.read("raw_sales_orders"))
    deliveries = [
        updates.where("update_id > 120"),
        updates.where("update_id <= 150"),
        updates,
    ]
    for batch, delivery in enumerate(deliveries, start=1):
        orders.merge(batch, delivery)
    assert_matches_definition(orders.table.read(), "orders_upsert", scrambled_dir)


def test_customers_keep_their_keys_and_only_replaced_rows_are_stamped(
    spark, make_exports
):
    folder = make_exports(
        raw_customers=make_rows("customer_id company_name", (20, "Kept"), (30, "Old")),
        raw_customer_updates=make_rows(
            "update_id customer_id company_name created_at",
            (1, 20, "Outdated", "2021-01-01 00:00:00"),
            (2, 30, None, "2022-01-01 00:00:00"),
            (3, 10, "Missed", "2023-01-01 00:00:00"),
        ),
    )
    raw = Exports(spark, folder)
    customers = CurrentCustomers(TableStore(spark), DerivedStar(raw))
    first, second, third = (
        datetime(2025, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3)
    )
    customers.load(raw.read("raw_customers"), first)
    customers.merge(1, raw.read("raw_customer_updates"), second)
    customers.merge(2, raw.read("raw_customer_updates"), third)
    stamps = F.day("dw_created_at"), F.day("dw_updated_at")
    rows = customers.table.read().select(
        "customer_key", "customer_id", "company_name", *stamps
    )
    assert sorted(rows.collect()) == [
        (1, 20, "Kept", 1, 1),
        (2, 30, None, 1, 2),
        (3, 10, "Missed", 2, 2),
    ]


def test_a_period_starts_with_each_change_also_back_to_earlier_values(
    spark, make_exports
):
    folder = make_exports(
        raw_customers=make_rows("customer_id territory_id city", (1, 10, "Anvil")),
        raw_customer_updates=make_rows(
            "update_id customer_id territory_id city created_at",
            (1, 1, 10, "Bellow", "2022-02-01 00:00:00"),
            (2, 1, 30, "Bellow", "2022-03-01 00:00:00"),
            (3, 1, None, "Bellow", "2022-03-01 00:00:00"),
            (4, 1, 10, "Bellow", "2022-04-01 00:00:00"),
        ),
    )
    periods = queries.dim_customer_history(spark, folder).select(
        "version_no",
        "territory_id",
        F.month("valid_from"),
        F.month("valid_to"),
        "is_current",
    )
    assert sorted(periods.collect()) == [
        (1, 10, 1, 3, False),
        (2, None, 3, 4, False),
        (3, 10, 4, None, True),
    ]


@pytest.mark.parametrize(
    "job, stop_at_commit",
    [
        (queries.fact_incremental_load, 5),
        (queries.fact_incremental_load, 6),
        (queries.gold_incremental_refresh, 8),
        (queries.orders_upsert, 2),
    ],
)
def test_a_job_stopped_mid_batch_carries_on(
    spark, scrambled_dir, tmp_path, job, stop_at_commit
):
    write, commits = Journal.write, []

    def write_or_stop(journal, number, record):
        commits.append(number)
        if len(commits) == stop_at_commit:
            raise InterruptedError
        write(journal, number, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "write", write_or_stop)
        job(spark, scrambled_dir, str(tmp_path))
    job(spark, scrambled_dir, str(tmp_path))
    files = set(tmp_path.rglob("*.parquet"))
    assert_matches_definition(
        job(spark, scrambled_dir, str(tmp_path)), job.__name__, scrambled_dir
    )
    assert set(tmp_path.rglob("*.parquet")) == files


def test_a_restatement_touches_only_the_files_of_its_year(spark, raw):
    store = TableStore(spark)
    rates = raw.read("raw_exchange_rates")
    lines = join_order_headers(
        raw.read("raw_sales_order_lines"), raw.read("raw_sales_orders")
    )

    def files():
        stored = Path(store.path(restatement.BOOKED_SALES)).rglob("*.parquet")
        return {(file, file.stat().st_mtime_ns) for file in stored}

    restatement.write_booked_sales(store, lines, daily_rates(rates, corrected=False))
    before = files()
    restatement.restate_year(store, 2024, daily_rates(rates))
    assert {file.parent.name for file, _ in before ^ files()} == {"year=2024"}
    assert (
        rows_by_key(restatement.summarize_restatement(store), "year")[
            2024
        ].restated_lines
        > 0
    )

    once = row_multiset(store.read(restatement.BOOKED_SALES))
    restatement.restate_year(store, 2024, daily_rates(rates))
    assert row_multiset(store.read(restatement.BOOKED_SALES)) == once

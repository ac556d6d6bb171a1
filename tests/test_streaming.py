"""Test that streaming output is unaffected by arrival order, batch boundaries and failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.functions.frames import present
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.files import Journal
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.jobs import (
    DailyRevenue,
    LineLoader,
    LineMatcher,
    StatusTracker,
)
from tallyhouse.streaming.landing import LandingZone
from tallyhouse.streaming.queries import stream_daily_revenue, stream_order_line_match
from tests.comparison import assert_matches_definition, collect_as_map
from tests.exports import make_rows

LINES = "raw_sales_order_lines"
ORDERS = "raw_sales_orders"
UPDATES = "raw_order_updates"

JOBS = {
    "stream_bronze_lines": (lambda store, raw: LineLoader(store), [LINES]),
    "stream_daily_revenue": (DailyRevenue, [LINES]),
    "stream_order_line_match": (lambda store, raw: LineMatcher(store), [LINES, ORDERS]),
    "stream_order_status": (lambda store, raw: StatusTracker(store), [UPDATES]),
}


@pytest.mark.parametrize("name", JOBS)
def test_handles_out_of_order_rows_and_micro_batch_replay(
    spark, scrambled_dir, tmp_path, name
):
    create_job, tables = JOBS[name]
    raw = Exports(spark, scrambled_dir)
    store = TableStore(spark, str(tmp_path / "tables"))
    zone = LandingZone(spark, str(tmp_path / "landing"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    intermediates_before = set(checkpoint_dir.glob("*/step-*"))

    def deliver_half(half):
        for table in tables:
            df = raw.read(table).withColumn("half", F.monotonically_increasing_id() % 2)
            zone.deliver(table, df.where(F.col("half") == half).drop("half"))

    def run_job():
        job = create_job(store, raw)
        job.start(*map(zone.stream, tables)).awaitTermination()
        return job

    original_write = Journal.write

    def write_and_fail(journal, number, record):
        original_write(journal, number, record)
        raise InterruptedError

    deliver_half(0)
    run_job()
    deliver_half(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "write", write_and_fail)
        run_job()
    job = run_job()
    assert job.table.batches() == [0, 1]
    result_df = present(job.read()) if name == "stream_daily_revenue" else job.read()
    assert_matches_definition(result_df, name, scrambled_dir)
    assert set(checkpoint_dir.glob("*/step-*")) == intermediates_before


def test_interrupted_backfill_resumes_without_duplicates(
    spark, scrambled_dir, tmp_path
):
    original_write = Journal.write

    def fail_on_second_delivery(journal, number, record):
        if number == 2 and not record:
            raise InterruptedError
        original_write(journal, number, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "write", fail_on_second_delivery)
        stream_daily_revenue(spark, scrambled_dir, str(tmp_path))
    for _ in range(2):
        result_df = stream_daily_revenue(spark, scrambled_dir, str(tmp_path))
        assert_matches_definition(result_df, "stream_daily_revenue", scrambled_dir)


def test_status_tracker_does_not_use_state_store(spark, scrambled_dir, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    zone.deliver(UPDATES, Exports(spark, scrambled_dir).read(UPDATES))
    query = StatusTracker(TableStore(spark)).start(zone.stream(UPDATES))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []


def test_active_stream_processes_each_delivery(spark, firm_dir, tmp_path):
    lines = Exports(spark, firm_dir).read(LINES)
    zone = LandingZone(spark, str(tmp_path))
    job = LineLoader(TableStore(spark), every="1 second")
    zone.deliver(LINES, lines.where("line_id < 5"))
    query = job.start(zone.stream(LINES))
    try:
        query.processAllAvailable()
        assert job.read().count() == 3
        zone.deliver(LINES, lines)
        query.processAllAvailable()
        assert job.read().count() == 13
    finally:
        query.stop()


def test_start_raises_for_existing_table_without_checkpoint(spark, firm_dir, tmp_path):
    lines = Exports(spark, firm_dir).read(LINES)
    zone = LandingZone(spark, str(tmp_path))
    job = LineLoader(TableStore(spark))
    job.table.append(0, lines.limit(1))
    zone.deliver(LINES, lines)
    with pytest.raises(RuntimeError, match="progress"):
        job.start(zone.stream(LINES))


def test_lines_join_order_header_within_seven_days_inclusive(spark, make_exports):
    source_dir = make_exports(
        raw_sales_orders=make_rows(
            "order_id customer_id created_at", (1, 5, "2024-03-10 00:00:00")
        ),
        raw_sales_order_lines=make_rows(
            "line_id order_id created_at",
            (1, 1, "2024-03-02 23:59:59.999999"),
            (2, 1, "2024-03-03 00:00:00"),
            (3, 1, "2024-03-17 00:00:00"),
            (4, 1, "2024-03-17 00:00:00.000001"),
            (5, 2, "2024-12-31 00:00:00"),
        ),
    )
    customer_by_line = collect_as_map(
        stream_order_line_match(spark, source_dir), "line_id", "customer_id"
    )
    assert customer_by_line == {1: None, 2: 5, 3: 5, 4: None, 5: None}

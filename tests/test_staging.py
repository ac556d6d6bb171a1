"""Test that staged CSV files are compressed and load without a shuffle."""

from pathlib import Path

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.exports import Exports
from tests.comparison import row_multiset
from tests.exports import make_rows

ORDERS_TABLE = "raw_sales_orders"


def test_staged_files_are_compressed_and_round_trip(
    spark, make_exports, tmp_path, capsys
):
    # Synthetic note covering the characters that require CSV quoting.
    note = ' Dock "4", \\ mornings\nonly 🚚 '
    source_dir = make_exports(
        **{ORDERS_TABLE: make_rows("order_id notes", *((n, note) for n in range(5000)))}
    )
    session = spark.newSession()
    orders = Exports(spark, source_dir).read(ORDERS_TABLE)
    csv_files = Warehouse(session, str(tmp_path)).files
    csv_files.stage(ORDERS_TABLE, orders)
    total_bytes = sum(
        file.stat().st_size
        for file in Path(csv_files.path(ORDERS_TABLE)).glob("part-*")
    )
    assert 4096 < total_bytes < 5000 * len(note) / 2

    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    assert row_multiset(csv_files.read(ORDERS_TABLE)) == row_multiset(orders)
    csv_files.read(ORDERS_TABLE).explain()
    assert "Exchange" not in capsys.readouterr().out

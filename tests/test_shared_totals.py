"""Test that the order totals shared by the marts are partitioned by customer."""

from pyspark.sql import functions as F

from tallyhouse.marts.totals import SalesTotals
from tallyhouse.settings import RunSettings
from tallyhouse.sources.store import TableStore
from tallyhouse.star.schemas import FACT
from tallyhouse.star.stored import StoredStar
from tests.comparison import row_multiset


def test_orders_of_same_customer_are_colocated_in_one_file(cluster_like):
    amounts = ("extended_price_usd", "standard_cost_usd", "gross_profit_usd")
    keys = ("id AS order_id", "id % 2000 AS customer_key", "1L AS territory_key")
    literals = (
        "20240101L AS date_key",
        "2024L AS year",
        "true AS is_domestic",
        "1L AS quantity",
    )
    sales_df = cluster_like.range(10_000).selectExpr(
        *keys, *literals, *(f"2.00 AS {c}" for c in amounts)
    )
    silver = TableStore(cluster_like)
    silver.replace(FACT, sales_df)
    totals = SalesTotals(StoredStar(silver), RunSettings())
    totals.share_order_totals()

    files = totals.months().inputFiles()
    customer_file_df = cluster_like.read.parquet(*files).select(
        "customer_key", F.input_file_name()
    )
    assert len(files) > 1 and customer_file_df.distinct().count() == 2000
    assert row_multiset(
        totals.accounts().select("total_orders", "total_revenue_usd")
    ) == {(5, 10): 2000}

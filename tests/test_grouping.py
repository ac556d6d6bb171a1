"""Check that high-cardinality aggregations shuffle once and hot keys keep partial aggregation."""

from pyspark.sql import functions as F

from tallyhouse.marts.totals import SalesTotals
from tallyhouse.operators import grouping
from tallyhouse.settings import RunSettings
from tallyhouse.star.stored import StoredStar
from tests.comparison import row_multiset


def test_product_totals_shuffle_stored_fact_table_once(warehouse, capsys):
    SalesTotals(StoredStar(warehouse.silver), RunSettings()).products(
        "category_key"
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_hot_keys_are_aggregated_separately_with_same_result(spark, monkeypatch):
    monkeypatch.setattr(grouping, "HOT_KEY_ROWS", 200)
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id % 100 END AS key", "id"
    )
    keys_per_call = []

    def sum_by_key(subset_df):
        keys_per_call.append({key for (key,) in row_multiset(subset_df.select("key"))})
        return subset_df.groupBy("key").agg(F.sum("id"))

    assert row_multiset(
        grouping.aggregate_by_key(df, "key", sum_by_key)
    ) == row_multiset(df.groupBy("key").sum("id"))
    assert keys_per_call == [set(range(100)), {None, -1}]

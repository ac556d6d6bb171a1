"""Check that incremental batches shuffle and rewrite little beyond the changed rows."""

import pytest

from tallyhouse.incremental.running_totals import RunningTotals
from tallyhouse.incremental.versions import resolve_duplicate_keys
from tallyhouse.marts.totals import SalesTotals
from tallyhouse.operators import joins
from tallyhouse.operators.joins import KeySet
from tallyhouse.settings import RunSettings
from tallyhouse.sources.store import TableStore
from tallyhouse.star.schemas import FACT
from tallyhouse.star.stored import StoredStar
from tests.comparison import row_multiset


def test_key_set_above_broadcast_row_limit_still_uses_broadcast_join(
    cluster_like, capsys
):
    key_set = KeySet.of(cluster_like.range(joins.MAX_BROADCAST_ROWS + 1), "id")
    key_set.others(cluster_like.range(10)).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


@pytest.mark.parametrize("limit", [1, 100])
def test_packed_ids_match_exactly(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MIN_PACKED_IDS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    matched_ids = [-(2**63), -65, -1, 0, 31, 63, 64, 2**63 - 1]
    unmatched_ids = [None, -64, -2, 1, 32, 62, 65, 127, 2**40]

    def make_df(ids):
        return spark.createDataFrame([(n,) for n in ids], "id long")

    key_set = KeySet.of(make_df([*matched_ids, None]), "id")
    df = make_df(matched_ids * 2 + unmatched_ids)
    assert row_multiset(key_set.matching(df)) == {(n,): 2 for n in matched_ids}
    assert row_multiset(key_set.others(df)) == {(n,): 1 for n in unmatched_ids}
    expected_flags = {(n, True): 2 for n in matched_ids} | {
        (n, False): 1 for n in unmatched_ids
    }
    assert row_multiset(key_set.flagged(df, "is_wanted")) == expected_flags


def test_resolver_receives_only_rows_with_duplicate_or_null_keys(spark):
    duplicate_rows = [(2, "b"), (2, "b"), (2, "c"), (None, "d"), (None, "d")]
    df = spark.createDataFrame([(1, "a"), *duplicate_rows], "id long, text string")
    seen_rows = set()

    def deduplicate(duplicates_df):
        seen_rows.update(row_multiset(duplicates_df))
        return duplicates_df.distinct()

    assert row_multiset(resolve_duplicate_keys(df, "id", deduplicate)) == row_multiset(
        df.distinct()
    )
    assert seen_rows == set(duplicate_rows)


def test_recomputes_only_accounts_with_removed_order_dates(spark):
    def make_sales_df(*rows):
        amount_cols = ("extended_price_usd", "standard_cost_usd", "gross_profit_usd")
        orders_df = spark.createDataFrame(
            rows, "order_id long, customer_key long, date_key long"
        )
        constant_exprs = (
            "1L AS territory_key",
            "2024L AS year",
            "1L AS quantity",
            "true AS is_domestic",
        )
        product_exprs = ("1L AS product_key", "1L AS category_key")
        return orders_df.selectExpr(
            "*",
            *constant_exprs,
            *product_exprs,
            *(f"2.50 AS {name}" for name in amount_cols),
        )

    silver = TableStore(spark)
    totals = RunningTotals(TableStore(spark), silver, RunSettings())
    unchanged_df = make_sales_df((1, 1, 20240101), (2, None, 20240102))
    removed_df = make_sales_df((3, None, 20240103))
    added_df = make_sales_df((3, 1, 20240103))
    silver.replace(FACT, unchanged_df.union(removed_df))
    totals.apply(1, make_sales_df(), silver.read(FACT))

    # Customer 1 only has an insert, so its existing sales do not need to be reread.
    silver.replace(FACT, unchanged_df.where("customer_key IS NULL"))
    totals.apply(2, removed_df, added_df)
    silver.replace(FACT, unchanged_df.union(added_df))
    recomputed_totals = SalesTotals(
        StoredStar(silver), RunSettings(), count_values=True
    )
    assert row_multiset(totals.accounts()) == row_multiset(
        recomputed_totals.accounts("territory_key")
    )

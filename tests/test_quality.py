"""Test the data quality checks against hand-calculated results."""

from datetime import date

import pytest

from tallyhouse.quality import queries
from tallyhouse.quality.row_counts import Expectation, check_row_counts
from tallyhouse.quality.sales_checks import ERROR_FLAGS, PASSED_LINES, QUARANTINED_LINES
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.store import TableStore
from tests.comparison import row_multiset, rows_by_key, collect_as_map
from tests.exports import make_rows


@pytest.mark.parametrize(
    "expectation, status",
    [
        (Expectation(50), "OK"),
        (Expectation(51), "WARN"),
        (Expectation(), "OK"),
        (Expectation(49, exact=True), "OK"),
        (Expectation(48, exact=True), "WARN"),
    ],
)
def test_row_count_check_tolerates_two_percent_shortfall(
    spark, make_exports, expectation, status
):
    raw = Exports(
        spark, make_exports(raw_products=[{"product_id": n} for n in range(49)])
    )
    assert check_row_counts(raw, {"raw_products": expectation}).first().status == status


def test_distinguishes_exact_duplicates_from_key_conflicts(spark, firm_dir):
    assert sorted(queries.dq_duplicate_keys(spark, firm_dir).collect()) == [
        ("line_id", "2", 2, 1),
        ("order_line", "1|2", 2, 1),
        ("order_line", "4|1", 2, 2),
        ("rate", "2022-03-01|EUR", 3, 3),
    ]


def test_reports_reason_for_each_missing_fx_conversion(spark, firm_dir):
    assert set(queries.dq_fx_missing(spark, firm_dir).collect()) == {
        ("EUR", date(2022, 3, 2), "bad_rate", 1, 1, 88.0),
        ("USD ", date(2032, 1, 1), "no_rate", 1, 1, 7.0),
        (None, None, "no_currency", 1, 1, None),
    }


def test_flagged_and_clean_revenue_reconcile_to_reported_total(spark, firm_dir):
    revenue_by_year = rows_by_key(
        queries.dq_revenue_reconciliation(spark, firm_dir), "year"
    )
    assert revenue_by_year[2022] == (2022, 1000.0, 400.0, 0.0, 88.0, 512.0)
    assert revenue_by_year[2023] == (2023, 600.0, 0.0, 500.0, 0.0, 100.0)


def test_union_of_passed_and_quarantined_lines_equals_input(spark, scrambled_dir):
    store = TableStore(spark)
    queries.dq_line_quarantine(spark, scrambled_dir, store.root)
    passed = row_multiset(store.read(PASSED_LINES))
    quarantined = row_multiset(store.read(QUARANTINED_LINES).drop(*ERROR_FLAGS))
    assert passed and quarantined
    assert passed + quarantined == row_multiset(
        Exports(spark, scrambled_dir).read("raw_sales_order_lines")
    )


def test_line_total_check_has_one_cent_tolerance(spark, make_exports):
    lines = make_rows(
        "line_id discount_pct extended_price",
        (1, None, "20.01"),
        (2, None, "19.98"),
        (3, "1", "0"),
    )
    defaults = {
        "order_id": 1,
        "product_id": 1,
        "quantity": 2,
        "unit_price": 10,
        "unit_cost_usd": 1,
    }
    source_dir = make_exports(
        raw_sales_orders=[{"order_id": 1}],
        raw_products=[{"product_id": 1}],
        raw_sales_order_lines=[line | defaults for line in lines],
    )
    assert collect_as_map(
        queries.dq_line_quarantine(spark, source_dir), "line_id", "wrong_total"
    ) == {2: True}


def test_price_at_threshold_is_not_an_outlier(spark, make_exports):
    prices = ["0.99", "1.00", "3.00", "9.00", "9.01"]
    source_dir = make_exports(
        raw_sales_orders=[{"order_id": 1}],
        raw_sales_order_lines=[
            {"line_id": n, "order_id": 1, "product_id": 1, "unit_price": price}
            for n, price in enumerate(prices)
        ],
    )
    outliers = collect_as_map(
        queries.dq_price_outliers(spark, source_dir), "unit_price_usd", "direction"
    )
    assert outliers == {0.99: "low", 9.01: "high"}

"""Test the star schema's business rules against hand-calculated results."""

from datetime import date

import pytest

from tallyhouse.functions.frames import present
from tallyhouse.star.queries import customer_segments
from tallyhouse.star.schemas import STAR_TABLES
from tests.comparison import assert_matches_definition, rows_by_key, collect_as_map


@pytest.fixture(scope="module")
def table(warehouse):
    return lambda name: present(warehouse.silver.read(name))


@pytest.fixture(scope="module")
def line(table):
    return rows_by_key(table("fact_sales"), "line_id")


@pytest.mark.parametrize("name", STAR_TABLES)
def test_stored_table_matches_its_definition(table, firm_dir, name):
    assert_matches_definition(table(name), name, firm_dir)


def test_dim_date_uses_iso_weeks_and_sunday_as_day_zero(table):
    days = rows_by_key(table("dim_date"), "date_key")
    first = days[20220101]
    assert len(days) == 1461
    assert (first.full_date, first.week_of_year, first.day_of_week) == (
        date(2022, 1, 1),
        52,
        6,
    )
    assert (first.fiscal_period_name, first.quarter_name) == ("FY2022-Q1", "Q1 2022")
    assert (days[20220102].day_of_week, days[20220102].is_weekend) == (0, True)
    assert (days[20240229].day_of_year, days[20241230].week_of_year) == (60, 1)


def test_surrogate_keys_follow_numeric_and_code_point_order(table):
    product_keys = collect_as_map(table("dim_product"), "product_id", "product_key")
    currency_keys = collect_as_map(
        table("dim_currency"), "currency_code", "currency_key"
    )
    assert product_keys == {100: 1, 200: 2, 300: 3, 2**40: 4}
    assert currency_keys == {"EUR": 1, "JPY": 2, "USD": 3, "eur": 4}


def test_territory_domestic_flag_requires_exact_match(table):
    flags = collect_as_map(table("dim_territory"), "territory_id", "is_domestic")
    assert flags == {10: True, 20: False, 30: None, 40: False}


def test_product_without_price_has_null_margin(table):
    margins = collect_as_map(table("dim_product"), "product_id", "gross_margin_pct")
    assert margins == {100: 0.5751, 200: None, 300: -0.2, 2**40: None}


def test_concatenation_skips_nulls_and_tenure_uses_as_of_date(table):
    tenures = collect_as_map(table("dim_employee"), "full_name", "tenure_years")
    addresses = collect_as_map(table("dim_customer"), "customer_id", "full_address")
    assert tenures == {"Kim Sample": 5.0, "": None, "Sample": -0.5}
    assert [addresses[n] for n in (1, 2, 4)] == ["Anvil, 01234, XH", "Bellow, XB", ""]


def test_fx_conversion_divides_by_latest_positive_daily_rate(line):
    assert (line[4].extended_price_local, line[4].extended_price_usd) == (88.0, 100.0)
    assert (line[4].gross_profit_usd, line[4].gross_margin_pct) == (15.0, 0.15)


def test_fx_conversion_skips_usd_and_amounts_without_valid_rate(line):
    assert (line[3].extended_price_usd, line[5].extended_price_usd) == (12.0, 88.0)


def test_half_a_cent_rounds_away_from_zero(line):
    assert (line[6].extended_price_usd, line[7].extended_price_usd) == (0.58, -0.58)


def test_line_without_revenue_has_zero_margin(line):
    assert (line[12].gross_profit_usd, line[12].gross_margin_pct) == (-1.0, 0.0)
    assert (line[11].gross_profit_usd, line[11].gross_margin_pct) == (None, 0.0)


def test_fact_keeps_duplicates_and_cancelled_orders_but_drops_orphan_lines(table):
    line_ids = [
        row.line_id for row in table("fact_sales").orderBy("sales_key").collect()
    ]
    assert line_ids == [3, 2, 2, *range(4, 14)]


def test_fact_takes_territory_from_order_and_domestic_flag_from_customer(line):
    assert (line[4].territory_key, line[4].is_domestic) == (2, True)


def test_unmatched_references_and_out_of_range_dates_yield_null_foreign_keys(line):
    unmatched = line[13]
    assert (unmatched.customer_key, unmatched.currency_key, unmatched.date_key) == (
        None,
        None,
        None,
    )
    assert (unmatched.year, line[11].year, line[10].product_key) == (2032, None, None)
    assert (line[9].date_key, line[9].shipped_date_key) == (20241231, None)


def test_customer_segmentation_includes_orphan_lines(spark, firm_dir):
    segments = rows_by_key(customer_segments(spark, firm_dir), "customer_id")
    assert segments[None] == (None, 2000.0, 500.0, 2000.0, "Enterprise")
    assert [segments[n].customer_segment for n in (1, 2, 3, 4)] == [
        "Mid-Market"
    ] * 3 + ["SMB"]


def test_segment_is_null_only_for_customers_without_lines(table):
    segments = collect_as_map(table("dim_customer"), "customer_id", "customer_segment")
    assert (segments[5], segments[6]) == (None, "SMB")

"""Test the marts' business rules against hand-calculated results."""

from datetime import date

import pytest

from tallyhouse.functions.frames import present
from tallyhouse.marts.sales_marts import SalesMarts, with_monthly_trend
from tallyhouse.marts.schemas import MART_TABLES
from tallyhouse.marts.wide_view import build_wide_sales
from tallyhouse.settings import RunSettings
from tallyhouse.star.stored import StoredStar
from tests.comparison import assert_matches_definition, rows_by_key, collect_as_map


@pytest.fixture(scope="module")
def mart(warehouse):
    return warehouse.gold.read


@pytest.mark.parametrize("name", MART_TABLES)
def test_stored_mart_matches_definition(mart, firm_dir, name):
    assert_matches_definition(present(mart(name)), name, firm_dir)


def test_wide_view_of_stored_star_matches_definition(warehouse, firm_dir):
    wide_df = present(build_wide_sales(StoredStar(warehouse.silver)))
    assert_matches_definition(wide_df, "denormalized_base", firm_dir)


def test_tied_customers_share_rank_and_null_revenue_ranks_last(mart):
    ranks = collect_as_map(
        mart("gold_sales_by_customer"), "customer_id", "customer_rank"
    )
    assert ranks == {1: 1, 2: 2, 3: 2, 4: 4, None: 5, 7: 6, 6: 7}


def test_year_without_sales_has_null_revenue_and_zero_orders(mart):
    customer = rows_by_key(mart("gold_sales_by_customer"), "customer_id")[1]
    assert [customer[f"revenue_{year}_usd"] for year in (2022, 2023, 2024)] == [
        1000,
        None,
        0,
    ]
    assert (customer.orders_2022, customer.orders_2023, customer.orders_2024) == (
        3,
        0,
        1,
    )
    assert (
        customer.total_lines,
        customer.avg_lines_per_order,
        customer.years_as_customer,
    ) == (7, 1.75, 3.0)


def test_margin_is_zero_for_zero_or_null_revenue(mart):
    margins = collect_as_map(
        mart("gold_sales_by_customer"), "customer_id", "gross_margin_pct"
    )
    assert (margins[1], margins[6], margins[7]) == (0.478, 0.0, 0.0)


def test_price_to_list_ratio_uses_rounded_selling_price(mart):
    products = rows_by_key(mart("gold_sales_by_product"), "product_id")
    assert products.keys() == {100, 200, 2**40, None}
    assert products[100].avg_selling_price_usd == 165.33
    assert products[100].price_to_list_ratio == 0.8267
    assert products[200].price_to_list_ratio == 0.0


def test_territory_has_separate_domestic_and_international_rows(mart):
    rows = rows_by_key(mart("gold_sales_by_territory"), "territory_id", "is_domestic")
    domestic = rows[20, True]
    international = rows[20, False]
    assert (domestic.total_revenue_usd, domestic.total_customers) == (100.0, 1)
    assert (international.total_revenue_usd, international.pct_of_total_revenue) == (
        1000.0,
        0.4746,
    )
    assert (international.yoy_growth_2022_2023, international.yoy_growth_2023_2024) == (
        None,
        0.0,
    )


def test_unclassified_customers_are_labelled_international_but_grouped_separately(mart):
    columns = ("segment", "total_revenue_usd", "top_country_by_revenue")
    assert set(mart("gold_international_vs_domestic").select(*columns).collect()) == {
        ("Domestic", 1000.0, "XH"),
        ("International", 1000.0, "XA"),
        ("International", 107.0, None),
    }


def test_monthly_domestic_and_international_revenue_exclude_unclassified_sales(mart):
    june = rows_by_key(mart("gold_sales_by_month"), "year", "month")[2023, 6]
    assert june.total_revenue_usd == 600.0
    assert (june.domestic_revenue_usd, june.international_revenue_usd) == (None, 500.0)


def test_missing_month_shifts_row_based_window_offsets(spark):
    monthly_df = (
        spark.range(15)
        .where("id <> 5")
        .selectExpr(
            "2022 + id div 12 AS year",
            "id % 12 + 1 AS month",
            "decimal(id + 1) AS total_revenue_usd",
        )
    )
    trend = rows_by_key(with_monthly_trend(monthly_df), "year", "month")
    assert trend[2022, 7].rolling_3m_revenue_usd == 4 + 5 + 7
    assert trend[2023, 1].prior_year_revenue_usd is None
    assert (trend[2023, 2].prior_year_revenue_usd, trend[2023, 2].yoy_growth_pct) == (
        1,
        13,
    )


def test_report_years_and_as_of_date_are_configurable(warehouse):
    settings = RunSettings(as_of=date(2032, 1, 1), report_years=(2022, 2032))
    customers_df = SalesMarts(StoredStar(warehouse.silver), settings).table(
        "gold_sales_by_customer"
    )
    rows = rows_by_key(customers_df, "customer_id")
    assert "revenue_2023_usd" not in customers_df.columns
    assert (rows[None].revenue_2032_usd, rows[1].years_as_customer) == (7.0, 10.0)

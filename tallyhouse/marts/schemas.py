"""Schema definitions for the marts."""

from __future__ import annotations

from functools import cache
from itertools import pairwise

from pyspark.sql.types import StructType

# {revenues}, {orders} and {growths} expand to one column per report year or consecutive year pair.
_MART_COLUMNS = {
    "gold_sales_by_customer": """
        customer_key bigint, customer_id bigint, company_name string, country_code string,
        is_domestic boolean, customer_segment string, total_revenue_usd double,
        total_cost_usd double, total_gross_profit_usd double, gross_margin_pct double,
        total_orders bigint, total_lines bigint, avg_order_value_usd double,
        avg_lines_per_order double, first_order_date date, last_order_date date,
        years_as_customer double, {revenues} {orders} customer_rank bigint,""",
    "gold_sales_by_product": """
        product_key bigint, product_id bigint, product_code string, product_name string,
        category_key bigint, category_name string, is_capital_equip boolean, list_price_usd double,
        total_revenue_usd double, total_cost_usd double, total_gross_profit_usd double,
        gross_margin_pct double, total_units_sold bigint, total_orders bigint,
        avg_selling_price_usd double, price_to_list_ratio double, {revenues}
        product_rank bigint,""",
    "gold_sales_by_territory": """
        territory_key bigint, territory_id bigint, territory_name string, territory_type string,
        is_domestic boolean, region_code string, total_revenue_usd double,
        total_gross_profit_usd double, gross_margin_pct double, total_orders bigint,
        total_customers bigint, avg_order_value_usd double, {revenues} {growths}
        pct_of_total_revenue double,""",
    "gold_sales_by_month": """
        year_month string, year bigint, month bigint, month_name string, quarter bigint,
        quarter_name string, fiscal_year bigint, fiscal_quarter bigint, fiscal_month bigint,
        total_revenue_usd double, total_cost_usd double, total_gross_profit_usd double,
        gross_margin_pct double, total_orders bigint, total_lines bigint, total_units_sold bigint,
        avg_order_value_usd double, domestic_revenue_usd double, international_revenue_usd double,
        prior_year_revenue_usd double, yoy_growth_pct double, rolling_3m_revenue_usd double,""",
    "gold_product_category_performance": """
        category_key bigint, category_id bigint, category_name string, is_capital_equip boolean,
        product_count bigint, total_revenue_usd double, total_units_sold bigint,
        total_gross_profit_usd double, gross_margin_pct double, avg_selling_price_usd double,
        total_orders bigint, pct_of_total_revenue double, {revenues} {growths}
        category_rank bigint,""",
    "gold_international_vs_domestic": """
        segment string, total_revenue_usd double, total_gross_profit_usd double,
        gross_margin_pct double, total_orders bigint, total_customers bigint,
        avg_order_value_usd double, pct_of_total_revenue double, {revenues} {growths}
        top_country_by_revenue string,""",
}

MART_TABLES = tuple(_MART_COLUMNS)


@cache
def mart_schema(mart: str, report_years: tuple[int, ...]) -> StructType:
    """Return the schema of a stored mart for the given report years."""
    columns_ddl = _MART_COLUMNS[mart].format(
        revenues="".join(f"revenue_{year}_usd double," for year in report_years),
        orders="".join(f"orders_{year} bigint," for year in report_years),
        growths="".join(
            f"yoy_growth_{prev_year}_{year} double,"
            for prev_year, year in pairwise(report_years)
        ),
    )
    return StructType.fromDDL(f"{columns_ddl} refreshed_at timestamp")

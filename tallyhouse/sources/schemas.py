"""Declared schemas of the order system's exports."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

_CUSTOMER_COLUMNS = """
    customer_id bigint, company_name string, contact_first string, contact_last string,
    contact_email string, phone string, address_line1 string, city string, state_province string,
    postal_code string, country_code string, country_name string, territory_id bigint,
    currency_code string, credit_limit_usd double, is_active boolean, customer_since date,
    purchase_weight double, created_at timestamp_ntz"""

_ORDER_COLUMNS = """
    order_id bigint, order_number string, customer_id bigint, employee_id bigint,
    territory_id bigint, order_date date, required_date date, shipped_date date,
    ship_address_line1 string, ship_city string, ship_state_prov string, ship_country_code string,
    currency_code string, status string, notes string, created_at timestamp_ntz"""

_RAW_COLUMNS = {
    "raw_product_categories": """
        category_id bigint, category_name string, category_desc string, is_capital_equip boolean,
        created_at timestamp_ntz""",
    "raw_products": """
        product_id bigint, category_id bigint, product_code string, product_name string,
        description string, list_price_usd decimal(18,2), standard_cost_usd decimal(18,2),
        weight_kg double, lead_time_days int, is_active boolean, created_at timestamp_ntz""",
    "raw_territories": """
        territory_id bigint, territory_name string, territory_type string, region_code string,
        manager_name string, created_at timestamp_ntz""",
    "raw_employees": """
        employee_id bigint, first_name string, last_name string, email string, territory_id bigint,
        hire_date date, is_active boolean, created_at timestamp_ntz""",
    "raw_currencies": """
        currency_code string, currency_name string, currency_symbol string,
        is_base_currency boolean, decimal_places int, created_at timestamp_ntz""",
    "raw_customers": _CUSTOMER_COLUMNS,
    "raw_exchange_rates": """
        rate_id bigint, rate_date date, from_currency string, to_currency string,
        exchange_rate decimal(18,6), created_at timestamp_ntz""",
    "raw_sales_orders": _ORDER_COLUMNS,
    "raw_sales_order_lines": """
        line_id bigint, order_id bigint, line_number int, product_id bigint, quantity int,
        unit_price decimal(18,2), discount_pct decimal(6,4), extended_price decimal(18,2),
        unit_cost_usd decimal(18,2), created_at timestamp_ntz""",
    "raw_order_updates": f"update_id bigint, {_ORDER_COLUMNS}",
    "raw_customer_updates": f"update_id bigint, {_CUSTOMER_COLUMNS}",
    "staged_csv_lines": "file_path string, line_no bigint, table_name string, line_text string",
}

RAW_TABLES = tuple(_RAW_COLUMNS)


@cache
def raw_schema(table: str) -> StructType:
    """Return the declared schema of a raw table, with columns in export order."""
    return StructType.fromDDL(_RAW_COLUMNS[table])

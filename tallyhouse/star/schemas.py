"""Table schemas and relationships of the star schema."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql.types import StructType

FACT = "fact_sales"

# Listed in write order: each table depends only on earlier ones. Every dimension starts with its
# surrogate key, followed by its natural key. Amounts are stored as decimals to keep totals exact.
_STAR_COLUMNS = {
    "dim_date": """
        date_key bigint, full_date date, year bigint, quarter bigint, month bigint,
        month_name string, month_name_short string, week_of_year bigint, day_of_week bigint,
        day_name string, day_of_month bigint, day_of_year bigint, is_weekend boolean,
        is_weekday boolean, fiscal_year bigint, fiscal_quarter bigint, fiscal_month bigint,
        fiscal_period_name string, quarter_name string, year_month string""",
    "dim_territory": """
        territory_key bigint, territory_id bigint, territory_name string, territory_type string,
        region_code string, is_domestic boolean, manager_name string, dw_created_at timestamp""",
    "dim_currency": """
        currency_key bigint, currency_code string, currency_name string, currency_symbol string,
        is_base_currency boolean, decimal_places bigint, dw_created_at timestamp""",
    "dim_product_category": """
        category_key bigint, category_id bigint, category_name string, category_desc string,
        is_capital_equip boolean, dw_created_at timestamp""",
    "dim_product": """
        product_key bigint, product_id bigint, category_key bigint, category_id bigint,
        category_name string, product_code string, product_name string, description string,
        list_price_usd decimal(18,2), standard_cost_usd decimal(18,2), gross_margin_pct double,
        weight_kg double, lead_time_days bigint, is_capital_equip boolean, is_active boolean,
        dw_created_at timestamp, dw_updated_at timestamp""",
    "dim_employee": """
        employee_key bigint, employee_id bigint, full_name string, email string,
        territory_key bigint, hire_date date, tenure_years double, is_active boolean,
        dw_created_at timestamp, dw_updated_at timestamp""",
    "dim_customer": """
        customer_key bigint, customer_id bigint, company_name string, contact_name string,
        contact_email string, phone string, full_address string, city string,
        state_province string, postal_code string, country_code string, country_name string,
        territory_key bigint, is_domestic boolean, customer_segment string, is_active boolean,
        customer_since date, dw_created_at timestamp, dw_updated_at timestamp""",
    FACT: """
        sales_key bigint, order_id bigint, line_id bigint, order_number string, line_number bigint,
        date_key bigint, shipped_date_key bigint, customer_key bigint, product_key bigint,
        category_key bigint, employee_key bigint, territory_key bigint, currency_key bigint,
        quantity bigint, unit_price_local decimal(18,2), discount_pct decimal(6,4),
        extended_price_local decimal(18,2), unit_price_usd decimal(18,2),
        extended_price_usd decimal(18,2), standard_cost_usd decimal(18,2),
        gross_profit_usd decimal(18,2), gross_margin_pct double, is_domestic boolean,
        order_status string, year bigint""",
}

STAR_TABLES = tuple(_STAR_COLUMNS)
PARTITION_COLUMNS = {FACT: ("year",)}

# Dimensions that grow with the business. The rest are small, manually maintained reference tables.
GROWING_DIMENSIONS = ("dim_customer", "dim_product")


@cache
def star_schema(table: str) -> StructType:
    """Return the schema of a stored star table, with columns in their declared order."""
    return StructType.fromDDL(_STAR_COLUMNS[table])


def surrogate_key(table: str) -> str:
    """Return the name of the table's surrogate key, which identifies rows in the warehouse."""
    return star_schema(table).names[0]


def natural_key(dimension: str) -> str:
    """Return the name of the dimension's natural key, as used by the source system."""
    return star_schema(dimension).names[1]


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship from a foreign key to a dimension's surrogate key.

    Attributes:
        raw_column: The source column used to look up ``from_column``.
        is_active: False for a secondary relationship to the same dimension, used only on request.
    """

    from_table: str
    from_column: str
    to_table: str
    raw_column: str
    is_active: bool = True


RELATIONSHIPS = (
    Relationship(FACT, "date_key", "dim_date", "order_date"),
    Relationship(FACT, "shipped_date_key", "dim_date", "shipped_date", is_active=False),
    Relationship(FACT, "customer_key", "dim_customer", "customer_id"),
    Relationship(FACT, "product_key", "dim_product", "product_id"),
    Relationship(FACT, "employee_key", "dim_employee", "employee_id"),
    Relationship(FACT, "territory_key", "dim_territory", "territory_id"),
    Relationship(FACT, "currency_key", "dim_currency", "currency_code"),
    Relationship("dim_product", "category_key", "dim_product_category", "category_id"),
)
RELATIONSHIP_BY_FOREIGN_KEY = {rel.from_column: rel for rel in RELATIONSHIPS}

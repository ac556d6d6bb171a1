"""The fact table denormalized with its main dimension attributes, for tools that cannot join."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame

from tallyhouse.star.schemas import FACT, star_schema
from tallyhouse.star.stored import Star

_ATTRIBUTES = {
    "dim_date": ("quarter", "month", "year_month", "quarter_name"),
    "dim_customer": ("customer_id", "company_name", "country_code", "customer_segment"),
    "dim_product": ("product_id", "product_code", "product_name", "list_price_usd"),
    "dim_product_category": ("category_id", "category_name", "is_capital_equip"),
    "dim_territory": (
        "territory_id",
        "territory_name",
        "territory_type",
        "region_code",
    ),
}


def build_wide_sales(star: Star) -> DataFrame:
    """Return one row per fact row. A null foreign key gives null attributes for that dimension."""
    columns = chain(star_schema(FACT).names, *_ATTRIBUTES.values())
    return star.sales_with(_ATTRIBUTES).select(*columns)

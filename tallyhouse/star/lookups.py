"""Resolve the source system's natural keys to dimension surrogate keys."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.star.schemas import GROWING_DIMENSIONS, natural_key, surrogate_key
from tallyhouse.star.stored import Star


def prepare_dimension_for_join(star: Star, dimension: str, *columns: str) -> DataFrame:
    """Select dimension columns, broadcasting a growing dimension if it is small enough."""
    dim_df = star.table(dimension, *columns)
    if dimension in GROWING_DIMENSIONS:
        return broadcast_if_small(dim_df, star.member_count(dimension))
    return dim_df


@dataclass(frozen=True)
class Lookup:
    """Resolves the raw column ``by`` to a dimension's surrogate key and selected attributes.

    Uses a left join, so rows with a null or unmatched join key are kept and get nulls.
    """

    by: str
    dimension: str
    key: str
    attributes: tuple[str, ...] = ()

    def apply(self, df: DataFrame, star: Star, columns: Collection[str]) -> DataFrame:
        """Add the key and attributes listed in ``columns``, skipping the join if there are none."""
        column_map = {self.key: surrogate_key(self.dimension)} | {
            a: a for a in self.attributes
        }
        column_map = {
            name: source for name, source in column_map.items() if name in columns
        }
        if not column_map:
            return df
        dim_columns = (natural_key(self.dimension), *column_map.values())
        dim_df = prepare_dimension_for_join(star, self.dimension, *dim_columns)
        return df.join(dim_df.toDF(self.by, *column_map), self.by, "left")


HOME_TERRITORY = Lookup(
    "territory_id", "dim_territory", "territory_key", ("is_domestic",)
)
CATEGORY = Lookup(
    "category_id",
    "dim_product_category",
    "category_key",
    ("category_name", "is_capital_equip"),
)

# A sale's territory comes from its order, but its is_domestic flag comes from its customer.
ORDER_LOOKUPS = (
    Lookup("order_date", "dim_date", "date_key"),
    Lookup("shipped_date", "dim_date", "shipped_date_key"),
    Lookup("employee_id", "dim_employee", "employee_key"),
    Lookup("territory_id", "dim_territory", "territory_key"),
    Lookup("currency_code", "dim_currency", "currency_key"),
)
CUSTOMER = Lookup("customer_id", "dim_customer", "customer_key", ("is_domestic",))
PRODUCT = Lookup("product_id", "dim_product", "product_key", ("category_key",))

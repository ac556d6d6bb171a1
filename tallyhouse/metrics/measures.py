"""Measure definitions for the semantic model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.money import MONEY, fraction, sum_cents, to_cents
from tallyhouse.metrics.request import Attribute
from tallyhouse.star.schemas import FACT, star_schema

# Measures aggregate this fact column with a distinct count. All other columns are summed.
ORDER_ID_COLUMN = "order_id"

# Numeric fact columns that the model never sums.
NON_ADDITIVE_FACT_COLUMNS = (ORDER_ID_COLUMN, "line_id", "date_key")

# The only dimension columns that the model can sum.
DIMENSION_SUMS = (
    "dim_product.list_price_usd",
    "dim_product.standard_cost_usd",
    "dim_product.weight_kg",
    "dim_employee.tenure_years",
)


@dataclass(frozen=True)
class Measure:
    """An aggregate of a fact column, or the ratio of two such aggregates."""

    label: str
    dividend: str
    divisor: str | None = None

    @property
    def parts(self) -> tuple[str, ...]:
        """The fact columns that are aggregated to compute the measure."""
        return (self.dividend, self.divisor) if self.divisor else (self.dividend,)

    def value(self) -> Column:
        """Build the measure expression from aggregated columns. Division by zero yields null."""
        totals = [
            F.zeroifnull(column) if column == ORDER_ID_COLUMN else F.col(column)
            for column in self.parts
        ]
        return fraction(*totals) if self.divisor else totals[0]


@dataclass(frozen=True)
class DimensionSum:
    """The sum of a dimension column, counting each member once, with or without sales."""

    attribute: Attribute

    @property
    def alias(self) -> str:
        """The name of the aggregated column."""
        return f"_sum_of_{self.attribute.alias}"

    def value(self) -> Column:
        """Return the aggregated column as the measure expression."""
        return F.col(self.alias)


MEASURES = {
    "total_revenue": Measure("Total Revenue", "extended_price_usd"),
    "total_cost": Measure("Total Cost", "standard_cost_usd"),
    "gross_profit": Measure("Gross Profit", "gross_profit_usd"),
    "gross_margin_pct": Measure(
        "Gross Margin %", "gross_profit_usd", "extended_price_usd"
    ),
    "total_orders": Measure("Total Orders", ORDER_ID_COLUMN),
    "total_units_sold": Measure("Total Units Sold", "quantity"),
    "avg_order_value": Measure(
        "Avg Order Value", "extended_price_usd", ORDER_ID_COLUMN
    ),
}


def aggregate_fact_column(column: str) -> Column:
    """Return the aggregate expression for a fact column used in a measure."""
    if column == ORDER_ID_COLUMN:
        return F.count_distinct(column)
    is_money = star_schema(FACT)[column].dataType.simpleString() == MONEY
    return sum_cents(to_cents(F.col(column))) if is_money else F.sum(column)


def resolve_measure(name: str) -> Measure | DimensionSum:
    """Resolve a named measure or column sum. Unqualified columns match the fact table first."""
    if name in MEASURES:
        return MEASURES[name]
    column = name.removeprefix(f"{FACT}.")
    numeric_columns = (
        f.name for f in star_schema(FACT) if isinstance(f.dataType, NumericType)
    )
    if column in numeric_columns and column not in NON_ADDITIVE_FACT_COLUMNS:
        return Measure(column, column)
    for qualified_name in DIMENSION_SUMS:
        if name in (qualified_name, qualified_name.partition(".")[2]):
            return DimensionSum(Attribute.named(qualified_name))
    known_measures = [*MEASURES, *DIMENSION_SUMS]
    raise ValueError(
        f"unknown measure {name!r}: use one of {known_measures} or a fact amount"
    )

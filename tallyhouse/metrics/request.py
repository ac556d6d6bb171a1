"""Request types and filter helpers for querying the semantic model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.star.schemas import (
    FACT,
    RELATIONSHIP_BY_FOREIGN_KEY,
    Relationship,
    star_schema,
)

# Join paths from the fact table to each table. dim_date is a role-playing dimension with two roles.
_JOIN_PATHS = {
    FACT: (),
    "order_date": (RELATIONSHIP_BY_FOREIGN_KEY["date_key"],),
    "shipped_date": (RELATIONSHIP_BY_FOREIGN_KEY["shipped_date_key"],),
    "dim_customer": (RELATIONSHIP_BY_FOREIGN_KEY["customer_key"],),
    "dim_product": (RELATIONSHIP_BY_FOREIGN_KEY["product_key"],),
    "dim_product_category": (
        RELATIONSHIP_BY_FOREIGN_KEY["product_key"],
        RELATIONSHIP_BY_FOREIGN_KEY["category_key"],
    ),
    "dim_employee": (RELATIONSHIP_BY_FOREIGN_KEY["employee_key"],),
    "dim_territory": (RELATIONSHIP_BY_FOREIGN_KEY["territory_key"],),
    "dim_currency": (RELATIONSHIP_BY_FOREIGN_KEY["currency_key"],),
}

DATE_ROLES = ("order_date", "shipped_date")


@dataclass(frozen=True)
class Attribute:
    """A model column and the role that determines its join path from the fact table."""

    role: str
    column: str

    @classmethod
    def named(cls, qualified_name: str, date_role: str = "order_date") -> Attribute:
        """Parse a ``table.column`` name, resolving ``dim_date`` to the given date role."""
        table, _, column = qualified_name.partition(".")
        attribute = cls(date_role if table == "dim_date" else table, column)
        if (
            attribute.role not in _JOIN_PATHS
            or column not in star_schema(attribute.table).names
        ):
            raise ValueError(f"unknown attribute {qualified_name!r}")
        return attribute

    @property
    def route(self) -> tuple[Relationship, ...]:
        """The join path from the fact table."""
        return _JOIN_PATHS[self.role]

    @property
    def table(self) -> str:
        """The table that contains the column."""
        return self.route[-1].to_table if self.route else FACT

    @property
    def data_type(self) -> DataType:
        """The column's declared type."""
        return star_schema(self.table)[self.column].dataType

    @property
    def alias(self) -> str:
        """A column alias that is unique across attributes."""
        return f"{self.role}__{self.column}"

    def is_described_by(self, other: Attribute) -> bool:
        """Return whether each row of this attribute's table determines one value of ``other``."""
        return other.route[: len(self.route)] == self.route

    @property
    def varies_within_order(self) -> bool:
        """Whether the value can differ across an order's lines, making order counts non-additive."""
        return not self.route or self.route[0].to_table == "dim_product"


@dataclass(frozen=True)
class Request:
    """A semantic model query: measures, grouping attributes and filters.

    Attributes use the form ``table.column``. ``dim_date`` resolves to the request's
    ``date_role``; to use both roles at once, write ``order_date`` or ``shipped_date`` instead.

    Attributes:
        measures: Names of measures or summable columns. A dimension column's sum is grouped and
            filtered only by attributes that the dimension determines. With no measures, the
            request returns one table's distinct attribute values, including members with no sales.
        by: The attributes to group by, or a mapping from output column names to attributes. Sales
            with a null or unmatched dimension key are grouped under null attributes.
        where: Filters by attribute: a value or list of values to keep (None matches null), or a
            function that builds a predicate from the column. Filters are combined with AND.
        top: Limit the result to the top N groups by the first measure, ranked in the ``position``
            column. Ties are broken by the attributes in ascending order.
        date_role: ``order_date`` or ``shipped_date``.
        subtotals: Add subtotals for every subset of the attributes. ``total_level`` is a bitmask
            with one bit per attribute, most significant first, set when it is rolled up.
    """

    measures: Sequence[str] = ()
    by: Sequence[str] | Mapping[str, str] = ()
    where: Mapping[str, object] = field(default_factory=dict)
    top: int | None = None
    date_role: str = "order_date"
    subtotals: bool = False

    def __post_init__(self) -> None:
        if not self.measures and not self.by:
            raise ValueError("a request needs a measure or an attribute")
        if self.date_role not in DATE_ROLES:
            raise ValueError(
                f"date_role must be one of {DATE_ROLES}, got {self.date_role!r}"
            )
        if not self.measures and (self.subtotals or self.top is not None):
            raise ValueError("top and subtotals need a measure")
        if self.top is not None and (self.top < 1 or self.subtotals):
            raise ValueError(
                "top must be positive and cannot be combined with subtotals"
            )

    def shown(self) -> dict[str, Attribute]:
        """Return the grouping attributes, keyed by output column name."""
        if isinstance(self.by, Mapping):
            group_by = {
                name: self._attribute(qualified_name)
                for name, qualified_name in self.by.items()
            }
        else:
            group_by = {
                attribute.column: attribute
                for attribute in map(self._attribute, self.by)
            }
        if (
            len(set(group_by.values())) < len(self.by)
            or group_by.keys() & self.measured().keys()
        ):
            raise ValueError(
                f"result columns repeat in {self.by}; name them with a mapping"
            )
        return group_by

    def measured(self) -> dict[str, str]:
        """Return the measures, keyed by output column name (without the table prefix)."""
        measures_by_name = {
            measure.rpartition(".")[2]: measure for measure in self.measures
        }
        if len(measures_by_name) < len(self.measures):
            raise ValueError(f"result columns repeat in {self.measures}")
        return measures_by_name

    def selections(self) -> dict[Attribute, object]:
        """Return the filters, keyed by attribute."""
        return {
            self._attribute(name): selection for name, selection in self.where.items()
        }

    def _attribute(self, qualified_name: str) -> Attribute:
        return Attribute.named(qualified_name, self.date_role)


def selected_values(selection: object) -> list | None:
    """Return the values that ``selection`` matches, or None if it is callable."""
    if callable(selection):
        return None
    return (
        list(selection)
        if isinstance(selection, list | tuple | set | range)
        else [selection]
    )


def selection_predicate(column: str, selection: object) -> Column:
    """Build the filter predicate that applies ``selection`` to ``column``."""
    values = selected_values(selection)
    if values is None:
        return selection(F.col(column))
    matches_value = F.col(column).isin([value for value in values if value is not None])
    return matches_value | F.col(column).isNull() if None in values else matches_value


def excludes_null(selection: object) -> bool:
    """Return whether ``selection`` is known to drop sales with null or unmatched dimension keys."""
    values = selected_values(selection)
    return values is not None and None not in values


def top_groups(
    df: DataFrame, measure: str, group_columns: Iterable[str], top: int | None
) -> DataFrame:
    """Return the ``top`` groups by ``measure`` with a ``position`` rank, or ``df`` if None."""
    if top is None:
        return df
    sort_order = [F.desc_nulls_last(measure), *map(F.asc_nulls_last, group_columns)]
    position = F.row_number().over(Window.orderBy(*sort_order)).alias("position")
    return df.orderBy(*sort_order).limit(top).select(position, "*")

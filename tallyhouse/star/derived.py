"""Derive the star schema tables from the raw tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import years_until
from tallyhouse.functions.frames import AUDIT_COLUMNS, conform_to_schema
from tallyhouse.functions.money import ratio
from tallyhouse.operators.ordering import build_balanced_window, add_row_number
from tallyhouse.settings import RunSettings
from tallyhouse.sources.exports import OverlayTableSource, TableSource
from tallyhouse.star import lookups
from tallyhouse.star.calendar import calendar_days
from tallyhouse.star.pricing import (
    USD_COLUMNS,
    daily_rates,
    with_usd_amounts,
    with_fx_rate,
)
from tallyhouse.star.schemas import (
    FACT,
    GROWING_DIMENSIONS,
    Relationship,
    natural_key,
    star_schema,
    surrogate_key,
)
from tallyhouse.star.segments import Segmentation, customer_revenue, segment_customers
from tallyhouse.star.stored import Star, with_dimension_attributes, filter_by_members

SALES_KEY_ORDER = ("order_id", "line_number", "line_id")
_ADDRESS_PARTS = (
    "address_line1",
    "city",
    "state_province",
    "postal_code",
    "country_code",
)


def with_contact_details(customers: DataFrame) -> DataFrame:
    """Add ``contact_name`` and ``full_address`` by concatenating their non-null parts."""
    return customers.withColumns(
        {
            "contact_name": F.concat_ws(" ", "contact_first", "contact_last"),
            "full_address": F.concat_ws(", ", *_ADDRESS_PARTS),
        }
    )


class DerivedStar:
    """The star schema, computed on demand from the raw tables.

    Spark cannot prune unused lookup joins or row numbering, so each table is built with only the
    steps that the requested columns need. For example, a monthly revenue report skips both
    surrogate key generation for the fact table and customer segmentation.
    """

    def __init__(
        self,
        raw: TableSource,
        settings: RunSettings | None = None,
        keys_from: Star | None = None,
    ) -> None:
        """If ``keys_from`` is given, look up foreign keys there instead of recomputing them."""
        self._raw = raw
        self._settings = settings or RunSettings()
        self._keys_from = keys_from or self
        self._numbered: dict[str, DataFrame] = {}
        self._member_counts: dict[str, int] = {}
        self._builders = {
            "dim_date": self._dates,
            "dim_territory": self._territories,
            "dim_currency": self._currencies,
            "dim_product_category": self._categories,
            "dim_product": self._products,
            "dim_employee": self._employees,
            "dim_customer": self._customers,
            FACT: self._sales,
        }

    def table(self, name: str, *columns: str) -> DataFrame:
        """Build the given columns of a table (default: all). Raw columns may also be requested."""
        schema = star_schema(name)
        output_columns = columns or schema.names
        df = self._builders[name](output_columns)
        if any(audit_column in output_columns for audit_column in AUDIT_COLUMNS):
            df = df.withColumns(
                dict.fromkeys(AUDIT_COLUMNS, F.lit(self._settings.run_at))
            )
        return conform_to_schema(df, schema, output_columns)

    def sales_with(self, attributes: Mapping[str, Sequence[str]]) -> DataFrame:
        """Return the fact table with the given dimension attributes, null where the key is null.

        Customer and product attributes are added during the key lookups, which avoids another
        shuffle of the resulting wide rows.
        """
        columns = list(star_schema(FACT).names)
        extended_lookups, matched_ids = [], {}
        for lookup in (lookups.CUSTOMER, lookups.PRODUCT):
            requested_attrs = attributes.get(lookup.dimension, ())
            columns += requested_attrs
            extra_attrs = (name for name in requested_attrs if name != lookup.by)
            extended_lookups.append(
                replace(lookup, attributes=(*lookup.attributes, *extra_attrs))
            )
            matched_ids[lookup.by] = F.when(
                F.col(lookup.key).isNotNull(), F.col(lookup.by)
            )
        sales = self._sales(columns, *extended_lookups).withColumns(matched_ids)
        sales = conform_to_schema(sales, star_schema(FACT), columns)
        for dimension, names in attributes.items():
            if dimension not in GROWING_DIMENSIONS:
                sales = with_dimension_attributes(
                    sales, self._keys_from, dimension, *names
                )
        return sales

    def sales_of(self, members: Sequence[DataFrame], *columns: str) -> DataFrame:
        """Return ``columns`` of the fact rows that match every join key DataFrame in ``members``.

        Filters are pushed below the join of lines and orders, unless ``sales_key`` is requested,
        which requires numbering all lines.
        """
        if "sales_key" in columns:
            return filter_by_members(self.table(FACT, *columns), members)
        tables = ("raw_sales_order_lines", "raw_sales_orders")
        raw = OverlayTableSource(
            self._raw,
            **{t: filter_by_members(self._raw.read(t), members) for t in tables},
        )
        return DerivedStar(raw, self._settings, self._keys_from).table(FACT, *columns)

    def join_columns(self, relationship: Relationship) -> tuple[str, str]:
        """Return the natural key columns to join on, which avoids a surrogate key lookup."""
        return relationship.raw_column, natural_key(relationship.to_table)

    def member_count(self, dimension: str) -> int:
        """Return the dimension's row count, cached after the first call."""
        if dimension not in self._member_counts:
            self._member_counts[dimension] = self.table(
                dimension, natural_key(dimension)
            ).count()
        return self._member_counts[dimension]

    @cached_property
    def segmentation(self) -> Segmentation:
        """Customer segmentation based on lifetime revenue."""
        return segment_customers(customer_revenue(self._raw))

    def _dates(self, columns: Collection[str]) -> DataFrame:
        start_date = self._settings.calendar_start
        end_date = self._settings.calendar_end
        return calendar_days(self._raw.spark, start_date, end_date, columns)

    def _territories(self, columns: Collection[str]) -> DataFrame:
        territories = self._members("dim_territory", "raw_territories", columns)
        return territories.withColumn(
            "is_domestic", F.col("territory_type") == "Domestic"
        )

    def _currencies(self, columns: Collection[str]) -> DataFrame:
        return self._members("dim_currency", "raw_currencies", columns)

    def _categories(self, columns: Collection[str]) -> DataFrame:
        return self._members("dim_product_category", "raw_product_categories", columns)

    def _products(self, columns: Collection[str]) -> DataFrame:
        products = self._members("dim_product", "raw_products", columns)
        if "gross_margin_pct" in columns:
            price = F.col("list_price_usd")
            cost = F.col("standard_cost_usd")
            products = products.withColumn(
                "gross_margin_pct", ratio(price - cost, price, 4)
            )
        return lookups.CATEGORY.apply(products, self._keys_from, columns)

    def _employees(self, columns: Collection[str]) -> DataFrame:
        employees = self._members("dim_employee", "raw_employees", columns)
        if "full_name" in columns:
            full_name = F.concat_ws(" ", "first_name", "last_name")
            employees = employees.withColumn("full_name", full_name)
        if "tenure_years" in columns:
            tenure = years_until(F.col("hire_date"), self._settings.as_of)
            employees = employees.withColumn("tenure_years", tenure)
        return lookups.HOME_TERRITORY.apply(employees, self._keys_from, columns)

    def _customers(self, columns: Collection[str]) -> DataFrame:
        customers = with_contact_details(
            self._members("dim_customer", "raw_customers", columns)
        )
        if "customer_segment" in columns:
            customers = customers.join(
                self.segmentation.customers, "customer_id", "left"
            )
        return lookups.HOME_TERRITORY.apply(customers, self._keys_from, columns)

    def _sales(
        self,
        columns: Collection[str],
        customer_lookup: lookups.Lookup = lookups.CUSTOMER,
        product_lookup: lookups.Lookup = lookups.PRODUCT,
    ) -> DataFrame:
        """Build the fact table, running order-level lookups once per order before joining lines."""
        lines = self._raw.read("raw_sales_order_lines")
        orders = self._raw.read("raw_sales_orders")
        needs_usd = any(name in columns for name in USD_COLUMNS)

        headers = orders.drop("created_at").withColumns(
            {"order_status": F.col("status"), "year": F.year("order_date")}
        )
        for lookup in (customer_lookup, *lookups.ORDER_LOOKUPS):
            headers = lookup.apply(headers, self._keys_from, columns)
        if needs_usd:
            headers = with_fx_rate(
                headers, daily_rates(self._raw.read("raw_exchange_rates"))
            )

        if "sales_key" in columns:
            # Join lines to headers in the task that assigns row numbers, to avoid shuffling wide
            # rows. Range sizes are computed from a join on the IDs alone.
            lines, window = build_balanced_window(
                lines, SALES_KEY_ORDER, width=len(columns)
            )
            enriched_lines = product_lookup.apply(lines, self._keys_from, columns)
            sales = window.row_number(
                window.ranges.join(enriched_lines, headers, "order_id"),
                "sales_key",
                outline=window.ranges.join(lines, orders, "order_id", "left_semi"),
            )
        else:
            sales = product_lookup.apply(lines, self._keys_from, columns).join(
                headers, "order_id"
            )

        renames = {
            "unit_price": "unit_price_local",
            "extended_price": "extended_price_local",
        }
        return (with_usd_amounts(sales) if needs_usd else sales).withColumnsRenamed(
            renames
        )

    def _members(
        self, dimension: str, raw_table: str, columns: Collection[str]
    ) -> DataFrame:
        """Read the raw table, adding a surrogate key in natural key order if it is requested."""
        key = surrogate_key(dimension)
        sort_key = natural_key(dimension)
        df = self._raw.read(raw_table)
        if key not in columns:
            return df
        if dimension not in GROWING_DIMENSIONS:
            return df.withColumn(key, F.row_number().over(Window.orderBy(sort_key)))
        if dimension not in self._numbered:
            self._numbered[dimension] = add_row_number(df, [sort_key], key)
        return self._numbered[dimension]

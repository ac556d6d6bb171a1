"""Base aggregates for the marts: totals by account, product, category and month."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_cents, to_cents
from tallyhouse.operators.grouping import aggregate_by_key
from tallyhouse.settings import RunSettings
from tallyhouse.sources.scratch import materialize
from tallyhouse.star.schemas import FACT, RELATIONSHIP_BY_FOREIGN_KEY
from tallyhouse.star.stored import Star, StoredStar

REVENUE = "total_revenue_usd"

# The amounts summed by every mart, mapped to their source columns in the fact table.
_AMOUNTS = {
    "revenue_cents": "extended_price_usd",
    "cost_cents": "standard_cost_usd",
    "profit_cents": "gross_profit_usd",
}


class Totals(Protocol):
    """Sales totals grouped by narrow keys. A result may have a finer grain than requested."""

    def accounts(self, *columns: str) -> DataFrame:
        """Return totals by ``account`` (the customer on the order) and ``columns``."""

    def products(self, *columns: str) -> DataFrame:
        """Return totals by ``product_key`` and ``columns``, which the key must determine."""

    def categories(self) -> DataFrame:
        """Return totals by ``category_key``."""

    def months(self) -> DataFrame:
        """Return totals by ``year`` and month. ``date_key`` is the month's first day in dim_date."""


class SalesTotals:
    """Computes :class:`Totals` from a star schema's fact table.

    All totals are pre-aggregated by order, which turns distinct order counts into plain counts.
    """

    def __init__(
        self, star: Star, settings: RunSettings, count_values: bool = False
    ) -> None:
        """If ``count_values`` is set, also count each sum's non-null inputs as ``<sum>_terms``."""
        self._star = star
        self._settings = settings
        self._count_values = count_values
        self._buyer, _ = star.join_columns(RELATIONSHIP_BY_FOREIGN_KEY["customer_key"])
        self._shared: dict[str, DataFrame] = {}

    def share_order_totals(self) -> None:
        """Materialize order and account totals so that later queries reuse a single scan."""
        lines = self._lines(self._buyer, "territory_key", "date_key", "is_domestic")
        # Co-locate each account's orders so they are partially aggregated before the next shuffle.
        orders_df = aggregate_by_key(lines, self._buyer, _aggregate_by_order)
        self._shared["orders"] = materialize(orders_df.drop("order_id"))
        self._shared["accounts"] = materialize(self.accounts("territory_key"))

    def share_product_totals(self) -> None:
        """Materialize product totals so that later queries reuse a single scan."""
        self._shared["products"] = materialize(self.products("category_key"))

    def accounts(self, *columns: str) -> DataFrame:
        """Return totals by ``account`` (the customer on the order) and ``columns``."""
        if "accounts" in self._shared:
            return self._shared["accounts"]
        years = self._settings.report_years
        return (
            self._whole_orders(self._buyer, "date_key", *columns)
            .groupBy(F.col(self._buyer).alias("account"), *columns)
            .agg(
                *self._totals(),
                *(
                    F.count_if(F.col("year") == year).alias(f"orders_{year}")
                    for year in years
                ),
                F.min("date_key").alias("first_date_key"),
                F.max("date_key").alias("last_date_key"),
            )
        )

    def products(self, *columns: str) -> DataFrame:
        """Return totals by ``product_key`` and ``columns``, which the key must determine."""
        if "products" in self._shared:
            return self._shared["products"]
        keys = ("product_key", *columns)

        def aggregate_products(lines: DataFrame) -> DataFrame:
            return _aggregate_by_order(lines).groupBy(*keys).agg(*self._totals())

        # Detecting hot product keys takes extra scans, which are only cheap on a stored fact table.
        if isinstance(self._star, StoredStar):
            return aggregate_by_key(
                self._lines(*keys), "product_key", aggregate_products
            )
        return aggregate_products(self._lines(*keys))

    def categories(self) -> DataFrame:
        """Return totals by ``category_key``."""
        return self._orders("category_key").groupBy("category_key").agg(*self._totals())

    def months(self) -> DataFrame:
        """Return totals by ``year`` and month. ``date_key`` is the month's first day in dim_date."""
        first_day_sql = f"greatest(date_key div 100 * 100 + 1, {self._settings.calendar_start:%Y%m%d})"
        month_key = F.when(F.isnotnull("date_key"), F.expr(first_day_sql)).alias(
            "date_key"
        )
        agg_exprs = self._totals(
            domestic_revenue_usd=F.col("is_domestic"),
            international_revenue_usd=~F.col("is_domestic"),
        )
        return (
            self._whole_orders("date_key", "is_domestic")
            .groupBy("year", month_key)
            .agg(*agg_exprs)
        )

    def _whole_orders(self, *columns: str) -> DataFrame:
        return (
            self._shared["orders"]
            if "orders" in self._shared
            else self._orders(*columns)
        )

    def _orders(self, *columns: str) -> DataFrame:
        """Aggregate line counts, units and amounts in cents by order and ``columns``."""
        return _aggregate_by_order(self._lines(*columns))

    def _lines(self, *columns: str) -> DataFrame:
        """Select each order line's order id, year, ``columns``, quantity and amounts in cents."""
        keys = ("order_id", "year", *columns)
        lines = self._star.table(FACT, *keys, "quantity", *_AMOUNTS.values())
        cents_exprs = (
            to_cents(F.col(source_col)).alias(name)
            for name, source_col in _AMOUNTS.items()
        )
        return lines.select(*keys, "quantity", *cents_exprs)

    def _totals(self, **revenue_filters: Column) -> list[Column]:
        """Return the marts' common aggregate expressions, plus a revenue sum for each filter."""
        revenue_filters |= {
            f"revenue_{year}_usd": F.col("year") == year
            for year in self._settings.report_years
        }
        cents_exprs = {
            REVENUE: F.col("revenue_cents"),
            "total_cost_usd": F.col("cost_cents"),
            "total_gross_profit_usd": F.col("profit_cents"),
            **{
                name: F.when(condition, F.col("revenue_cents"))
                for name, condition in revenue_filters.items()
            },
        }
        exprs_to_count = (
            cents_exprs | {"total_units_sold": F.col("quantity")}
            if self._count_values
            else {}
        )
        return [
            *(sum_cents(expr).alias(name) for name, expr in cents_exprs.items()),
            *(
                F.count(expr).alias(f"{name}_terms")
                for name, expr in exprs_to_count.items()
            ),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("lines").alias("total_lines"),
            F.count("*").alias("total_orders"),
        ]


def _aggregate_by_order(lines: DataFrame) -> DataFrame:
    """Group order lines by all non-measure columns, then sum the measures and count the lines."""
    measure_cols = ("quantity", *_AMOUNTS)
    by_order = lines.groupBy(
        *(name for name in lines.columns if name not in measure_cols)
    )
    return by_order.agg(
        *(F.sum(name).alias(name) for name in measure_cols), F.count("*").alias("lines")
    )

"""Entry points that build a single mart directly from a directory of raw exports.

Each mart is overwritten under ``root``, or written to a new scratch directory, and then read back.
To build all six from a stored star schema, use :func:`tallyhouse.plans.gold.build_gold`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import present
from tallyhouse.marts.sales_marts import SalesMarts
from tallyhouse.marts.wide_view import build_wide_sales
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.scratch import temporary_intermediates
from tallyhouse.sources.store import TableStore
from tallyhouse.star.derived import DerivedStar


def denormalized_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every fact row with its date, customer, product, category and territory attributes."""
    return present(build_wide_sales(DerivedStar(Exports(spark, source_dir))))


def gold_sales_by_customer(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the customer mart: total and yearly revenue, profit, orders, date range and rank."""
    return _write_mart(spark, source_dir, root, "gold_sales_by_customer")


def gold_sales_by_product(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the mart of sold products: revenue, profit, units, selling vs. list price and rank."""
    return _write_mart(spark, source_dir, root, "gold_sales_by_product")


def gold_sales_by_territory(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the territory mart: revenue, profit, orders, customers, YoY growth and share."""
    return _write_mart(spark, source_dir, root, "gold_sales_by_territory")


def gold_sales_by_month(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the monthly mart: revenue, profit, volume, domestic split, growth and rolling total."""
    return _write_mart(spark, source_dir, root, "gold_sales_by_month")


def gold_product_category_performance(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the category mart: products sold, revenue, profit, average price, share, growth, rank."""
    return _write_mart(spark, source_dir, root, "gold_product_category_performance")


def gold_international_vs_domestic(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the international vs. domestic mart: revenue, profit, growth, share and top country."""
    return _write_mart(spark, source_dir, root, "gold_international_vs_domestic")


@temporary_intermediates()
def _write_mart(
    spark: SparkSession, source_dir: str, root: str | None, mart: str
) -> DataFrame:
    store = TableStore(spark, root)
    store.replace(mart, SalesMarts(DerivedStar(Exports(spark, source_dir))).table(mart))
    return present(store.read(mart))

"""Entry points that each build one star schema dataset from a directory of raw exports.

Entry points that write a table overwrite it under ``root`` (default: a new scratch directory) and
return the rows read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import present
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.scratch import temporary_intermediates
from tallyhouse.sources.store import TableStore
from tallyhouse.star.derived import DerivedStar
from tallyhouse.star.pricing import SALES_LINE_COLUMNS, sales_lines
from tallyhouse.star.stored import StoredStar


def dim_territory(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the sales territory dimension with a surrogate key and a domestic flag."""
    return _write_table(spark, source_dir, root, "dim_territory")


def dim_currency(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the currency dimension with surrogate keys assigned in currency code order."""
    return _write_table(spark, source_dir, root, "dim_currency")


def dim_product_category(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the product category dimension with a surrogate key."""
    return _write_table(spark, source_dir, root, "dim_product_category")


def dim_product(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the product dimension with a surrogate key, category details and list price margin."""
    return _write_table(spark, source_dir, root, "dim_product")


def dim_employee(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the employee dimension with a surrogate key, full name, territory and tenure."""
    return _write_table(spark, source_dir, root, "dim_employee")


def dim_customer(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the customer dimension with a surrogate key, contact details, territory and segment.

    The revenue segment is null for customers without order lines.
    """
    return _write_table(spark, source_dir, root, "dim_customer")


def fact_sales(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the sales fact table, partitioned by year.

    Each row is one order line with a gapless surrogate key, all dimension keys and USD amounts.
    """
    return _write_table(spark, source_dir, root, "fact_sales")


def sales_lines_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines in USD at the order date's rate, with cost, profit and margin.

    Lines without a matching order are excluded.
    """
    return present(sales_lines(Exports(spark, source_dir)).select(*SALES_LINE_COLUMNS))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the revenue, segment and both thresholds for each customer ID found on an order."""
    return present(DerivedStar(Exports(spark, source_dir)).segmentation.customers)


@temporary_intermediates()
def _write_table(
    spark: SparkSession, source_dir: str, root: str | None, name: str
) -> DataFrame:
    star = StoredStar(TableStore(spark, root))
    star.replace(name, DerivedStar(Exports(spark, source_dir)))
    return present(star.table(name))

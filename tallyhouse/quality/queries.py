"""Entry points that each run one data-quality check on a directory of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import present
from tallyhouse.marts.sales_marts import REVENUE, with_monthly_trend
from tallyhouse.metrics.model import SemanticModel
from tallyhouse.metrics.request import Request
from tallyhouse.quality import deliveries, keys, profiling, sales_checks, star_checks
from tallyhouse.settings import RunSettings
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.store import TableStore
from tallyhouse.star.derived import DerivedStar
from tallyhouse.star.pricing import sales_lines


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return five rows each of products, customers and order lines for a spot check."""
    tables = ("raw_products", "raw_customers", "raw_sales_order_lines")
    return profiling.preview_rows(Exports(spark, source_dir), tables)


def dq_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the large tables' columns: rows, nulls, max length and approximate distinct count."""
    tables = (
        "raw_sales_order_lines",
        "raw_sales_orders",
        "raw_customers",
        "raw_products",
    )
    return profiling.profile_columns(Exports(spark, source_dir), tables)


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate natural keys, distinguishing exact duplicates from conflicting rows."""
    return keys.find_duplicate_keys(Exports(spark, source_dir))


def dq_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the raw tables."""
    return keys.count_orphan_keys(Exports(spark, source_dir))


def dq_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each month's late-arriving revenue and how long after month end it kept arriving."""
    return present(deliveries.late_arriving_sales(Exports(spark, source_dir)))


def dq_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare daily order counts with a trailing same-weekday average to detect missing data."""
    orders_df = Exports(spark, source_dir).read("raw_sales_orders")
    return deliveries.daily_volume(orders_df, RunSettings())


def dq_fx_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales treated as USD because no valid exchange rate exists."""
    return present(sales_checks.find_unconverted_sales(Exports(spark, source_dir)))


def dq_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each year's revenue from duplicates, cancelled orders and missing exchange rates."""
    return present(
        sales_checks.reconcile_revenue(sales_lines(Exports(spark, source_dir)))
    )


def dq_line_quarantine(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine lines that the fact table would drop, load without a product or misprice."""
    return sales_checks.quarantine_lines(
        Exports(spark, source_dir), TableStore(spark, root)
    )


def dq_territory_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales booked outside the customer's territory."""
    return present(sales_checks.find_territory_mismatches(Exports(spark, source_dir)))


def dq_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find lines whose USD unit price is an outlier relative to the product's median."""
    return present(
        sales_checks.find_price_outliers(sales_lines(Exports(spark, source_dir)))
    )


def dq_null_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls in each of the fact table's six required foreign keys."""
    return star_checks.null_foreign_keys(DerivedStar(Exports(spark, source_dir)))


def dq_margin_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the minimum, quartiles and maximum of the line margins."""
    return star_checks.margin_distribution(DerivedStar(Exports(spark, source_dir)))


def customer_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the customers in each revenue segment."""
    return star_checks.segment_sizes(DerivedStar(Exports(spark, source_dir)))


def dq_month_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that sales cover exactly the months of the report years, showing revenue and growth."""
    group_columns = ("fact_sales.year", "dim_date.month", "dim_date.year_month")
    model = SemanticModel(DerivedStar(Exports(spark, source_dir)))
    revenue_df = model.answer(Request(("total_revenue",), group_columns))
    monthly_df = with_monthly_trend(
        revenue_df.withColumnRenamed("total_revenue", REVENUE)
    )
    return present(star_checks.month_coverage(monthly_df, RunSettings()))

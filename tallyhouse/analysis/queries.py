"""Entry points that each run one analysis on a directory of raw exports with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import (
    concessions,
    currency,
    customers,
    estimates,
    fulfilment,
    products,
    retention,
)
from tallyhouse.analysis.credit import find_credit_overruns
from tallyhouse.functions.frames import present, union_all
from tallyhouse.settings import RunSettings
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.store import TableStore
from tallyhouse.star.pricing import daily_rates, sales_lines
from tallyhouse.star.segments import customer_revenue

SKETCH_TABLE = "monthly_sales_sketches"


def customer_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's gap-filled monthly revenue, rolling totals and growth."""
    return present(
        customers.compute_monthly_trend(
            sales_lines(Exports(spark, source_dir)), RunSettings()
        )
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return retention and revenue for customer cohorts defined by month of first order."""
    sales = sales_lines(Exports(spark, source_dir))
    return present(customers.compute_cohort_retention(sales, RunSettings()))


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count year-over-year customer transitions between revenue segments."""
    return present(
        customers.count_segment_transitions(
            sales_lines(Exports(spark, source_dir)), RunSettings()
        )
    )


def customer_revenue_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down yearly revenue change by won, growing, shrinking and lost customers."""
    sales = sales_lines(Exports(spark, source_dir))
    return present(retention.compute_revenue_movements(sales, RunSettings()))


def overdue_reorders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customer-product pairs not reordered within twice their mean reorder interval."""
    sales = sales_lines(Exports(spark, source_dir))
    return present(retention.overdue_reorders(sales, RunSettings()))


def customer_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts into firms by transitively matching emails and phone numbers."""
    return customers.find_duplicate_groups(
        Exports(spark, source_dir).read("raw_customers")
    )


def firm_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders and revenue per firm, aggregated across its duplicate accounts."""
    raw = Exports(spark, source_dir)
    groups = customers.find_duplicate_groups(raw.read("raw_customers"))
    return present(customers.summarize_sales_by_firm(sales_lines(raw), groups))


def top_products_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's top three products by revenue, with their share of its total."""
    return present(
        products.get_top_products_per_customer(sales_lines(Exports(spark, source_dir)))
    )


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by revenue, with their cumulative share and ABC class."""
    return present(products.assign_abc_classes(sales_lines(Exports(spark, source_dir))))


def price_volume_bridge(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Break down each category's revenue change by volume, price, new and lost products."""
    raw = Exports(spark, source_dir)
    return present(
        products.compute_revenue_bridge(
            sales_lines(raw), raw.read("raw_products"), year
        )
    )


def frequent_product_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sets of two to four products that are ordered together at least ten times."""
    return present(
        products.find_frequent_itemsets(
            Exports(spark, source_dir).read("raw_sales_order_lines")
        )
    )


def discount_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return discounts and losses on below-cost sales by employee and year."""
    return present(
        concessions.summarize_discounts_by_employee(
            sales_lines(Exports(spark, source_dir))
        )
    )


def product_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the return rate and refunded amount for each product with returns."""
    return present(
        concessions.summarize_returns_by_product(
            sales_lines(Exports(spark, source_dir))
        )
    )


def fx_carry_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert foreign-currency orders at the latest known rate, regardless of its age."""
    raw = Exports(spark, source_dir)
    orders = raw.read("raw_sales_orders")
    lines = raw.read("raw_sales_order_lines")
    rates = daily_rates(raw.read("raw_exchange_rates"))
    return present(currency.convert_at_latest_rate(orders, lines, rates))


def constant_currency_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each territory's yearly growth, with and without exchange rate effects."""
    raw = Exports(spark, source_dir)
    rates = daily_rates(raw.read("raw_exchange_rates"))
    return present(
        currency.compute_constant_currency_growth(
            sales_lines(raw), rates, RunSettings()
        )
    )


def shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return days to ship and late shipment counts by territory and order month."""
    return present(
        fulfilment.summarize_shipping_times(
            Exports(spark, source_dir).read("raw_sales_orders")
        )
    )


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and value of booked but unshipped orders for every day and territory."""
    raw = Exports(spark, source_dir)
    orders = raw.read("raw_sales_orders")
    territories = raw.read("raw_territories")
    return present(
        fulfilment.compute_daily_backlog(
            orders, sales_lines(raw), territories, RunSettings()
        )
    )


def customer_credit_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find order dates on which a customer's open order value exceeded that day's credit limit."""
    raw = Exports(spark, source_dir)
    versions = union_all([raw.read("raw_customers"), raw.read("raw_customer_updates")])
    return find_credit_overruns(
        raw.read("raw_sales_orders"), sales_lines(raw), versions
    )


def segment_thresholds_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the two segment thresholds and the resulting segment sizes."""
    return estimates.estimate_segment_thresholds(
        customer_revenue(Exports(spark, source_dir))
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the maximum and approximate p50, p90 and p99 order values by territory and year."""
    return present(
        estimates.estimate_order_value_quantiles(
            sales_lines(Exports(spark, source_dir))
        )
    )


def approx_distinct_rollup(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Store monthly sketches and estimate distinct orders and customers at four grains."""
    raw = Exports(spark, source_dir)
    store = TableStore(spark, root)
    orders = raw.read("raw_sales_orders")
    lines = raw.read("raw_sales_order_lines")
    store.replace(
        SKETCH_TABLE, estimates.build_monthly_sketches(orders, lines, RunSettings())
    )
    return present(estimates.roll_up_sketches(store.read(SKETCH_TABLE)))

"""Customer retention metrics: yearly revenue movements and overdue reorders.

``sales`` is always a DataFrame with the schema of :func:`tallyhouse.star.pricing.sales_lines`.
Lines are pre-aggregated by year or day before grouping by customer, so high-volume customers do
not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analysis.customers import filter_reportable_sales
from tallyhouse.functions.money import fraction, ratio
from tallyhouse.settings import RunSettings
from tallyhouse.star.pricing import is_cancelled


def compute_revenue_movements(sales: DataFrame, settings: RunSettings) -> DataFrame:
    """Break down each reporting year's revenue change by customer movement type.

    A customer with sales in both the current and prior year is ``grown``, ``shrunk`` or ``level``.
    One with sales only in the prior year is ``lost``. The rest are ``new``, or ``won_back`` if they
    purchased in an earlier reporting year. Null amounts count as 0.
    """
    yearly_revenue = (
        filter_reportable_sales(sales, settings)
        .groupBy("customer_id", F.year("order_date").alias("sold_in"))
        .agg(F.zeroifnull(F.sum("extended_price_usd")).alias("amount"))
        .withColumn(
            "first_year", F.min("sold_in").over(Window.partitionBy("customer_id"))
        )
    )
    stack_expr = "stack(2, sold_in, NULL, amount, sold_in + 1, amount, NULL) AS (year, prior, revenue)"
    yoy_revenue = (
        yearly_revenue.selectExpr("customer_id", "first_year", stack_expr)
        .where(
            F.col("year").between(
                settings.report_start.year + 1, settings.report_end.year
            )
        )
        .groupBy("customer_id", "first_year", "year")
        .agg(F.max("prior").alias("prior"), F.max("revenue").alias("revenue"))
    )
    prior_revenue = F.col("prior")
    revenue = F.col("revenue")
    movement = (
        F.when(revenue.isNull(), "lost")
        .when(F.col("year") == F.col("first_year"), "new")
        .when(prior_revenue.isNull(), "won_back")
        .when(revenue > prior_revenue, "grown")
        .when(revenue < prior_revenue, "shrunk")
        .otherwise("level")
    )
    prior_total = F.zeroifnull(F.sum(prior_revenue))
    current_total = F.zeroifnull(F.sum(revenue))
    return yoy_revenue.groupBy("year", movement.alias("movement")).agg(
        F.count("*").alias("customer_count"),
        prior_total.alias("prior_revenue_usd"),
        current_total.alias("revenue_usd"),
        (current_total - prior_total).alias("revenue_change_usd"),
    )


def overdue_reorders(
    sales: DataFrame,
    settings: RunSettings,
    min_purchases: int = 3,
    gap_multiplier: int = 2,
) -> DataFrame:
    """Find customer-product pairs with repeat purchases that are overdue for a reorder.

    A purchase is a day in the reporting period with a non-cancelled order for a positive quantity
    of the product. A pair is overdue if it has at least ``min_purchases`` purchases and the time
    from the last one to the end of the period exceeds ``gap_multiplier`` times the mean gap
    between purchases.
    """
    group_cols = ("customer_id", "product_id")
    purchases = (
        filter_reportable_sales(sales, settings)
        .where(F.isnotnull("product_id") & (F.col("quantity") > 0) & ~is_cancelled())
        .groupBy(*group_cols, "order_date")
        .agg(F.sum("extended_price_usd").alias("amount"))
    )
    purchase_stats = purchases.groupBy(*group_cols).agg(
        F.count("*").alias("purchases"),
        F.max("order_date").alias("last_purchase"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("span"),
        ratio(F.sum("amount"), F.count("amount"), 2).alias("mean_purchase_usd"),
    )
    n_gaps = F.col("purchases") - 1
    days_since = F.datediff(F.lit(settings.report_end), "last_purchase")
    is_overdue = days_since * n_gaps > gap_multiplier * F.col("span")
    return purchase_stats.where(
        (F.col("purchases") >= min_purchases) & is_overdue
    ).select(
        *group_cols,
        "purchases",
        "last_purchase",
        fraction(F.col("span"), n_gaps).alias("mean_gap_days"),
        days_since.alias("days_since"),
        "mean_purchase_usd",
    )

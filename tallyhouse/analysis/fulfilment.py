"""Shipping time and order backlog metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month, month_number
from tallyhouse.functions.frames import union_all
from tallyhouse.functions.money import fraction
from tallyhouse.settings import RunSettings
from tallyhouse.star.pricing import is_cancelled


def summarize_shipping_times(orders: DataFrame) -> DataFrame:
    """Aggregate shipped orders, late orders and days to ship by territory and order month.

    An order with a ship date before its order date counts as unshipped. Exact percentiles are
    computed from a histogram of days to ship, whose size is bounded by the date range rather than
    the number of orders.
    """
    group_cols = ("territory_id", "month")
    days = F.datediff("shipped_date", "order_date")
    histogram = (
        orders.dropna(subset="order_date")
        .withColumns(
            {
                "month": month_number(F.col("order_date")),
                "days": F.when(days >= 0, days),
            }
        )
        .groupBy(*group_cols, "days")
        .agg(
            F.count("*").alias("orders"),
            F.count("days").alias("shipped"),
            F.count_if(F.expr("days >= 0 AND shipped_date > required_date")).alias(
                "late"
            ),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("shipped").over(group_window.orderBy("days")),
            "overall": F.sum("shipped").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("overall") * percent, F.col("days"))
        )

    return (
        cumulative.groupBy(*group_cols)
        .agg(
            format_month(F.col("month")).alias("year_month"),
            F.sum("orders").alias("order_count"),
            F.sum("shipped").alias("shipped_orders"),
            F.sum("late").alias("late_orders"),
            fraction(F.sum(F.col("days") * F.col("shipped")), F.sum("shipped")).alias(
                "avg_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
        .drop("month")
    )


def compute_daily_backlog(
    orders: DataFrame, sales: DataFrame, territories: DataFrame, settings: RunSettings
) -> DataFrame:
    """Compute open order count and value for every territory and day in the reporting period.

    Instead of exploding each order into one row per open day, emit one delta when it opens and a
    negated delta when it ships. The daily balances are a running sum of those deltas.
    """
    start_date = F.lit(settings.report_start)
    end_date = F.lit(settings.report_end)
    order_cols = ("territory_id", "status", "order_date", "shipped_date")
    open_date = F.greatest("order_date", start_date)
    is_ever_open = F.col("shipped_date").isNull() | (F.col("shipped_date") > open_date)
    order_measures = union_all(
        [
            orders.select(*order_cols, F.lit(1).alias("orders")),
            sales.select(*order_cols, F.col("extended_price_usd").alias("amount")),
        ]
    )
    stack_expr = "stack(2, opened, orders, amount, shipped_date, -orders, -amount)"
    daily_deltas = (
        order_measures.where(
            F.col("order_date").isNotNull() & ~is_cancelled() & is_ever_open
        )
        .withColumn("opened", open_date)
        .selectExpr("territory_id", f"{stack_expr} AS (backlog_date, orders, amount)")
        .groupBy("territory_id", "backlog_date")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    )
    date_spine = F.explode(F.sequence(start_date, end_date)).alias("backlog_date")
    running_window = Window.partitionBy("territory_id").orderBy("backlog_date")
    return (
        territories.select("territory_id", date_spine)
        .join(daily_deltas, ["territory_id", "backlog_date"], "left")
        .select(
            "territory_id",
            "backlog_date",
            F.zeroifnull(F.sum("orders").over(running_window)).alias("open_orders"),
            F.zeroifnull(F.sum("amount").over(running_window)).alias("backlog_usd"),
        )
    )

"""Timeliness and completeness checks on data from the order system."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month, month_number
from tallyhouse.settings import RunSettings
from tallyhouse.sources.exports import OverlayTableSource, TableSource
from tallyhouse.star.pricing import sales_lines


def late_arriving_sales(raw: TableSource) -> DataFrame:
    """Summarize sales recorded after month end, by order month.

    Late arrivals change figures that were already reported. A line counts as recorded once both
    the line and its order header exist. ``days_to_close`` is the number of days from month end to
    the last recorded line, or 0 if none was late. Lines without an order date are excluded.
    Duplicates are counted, as they are in the fact table.
    """
    orders_df = raw.read("raw_sales_orders").withColumn(
        "header_at", F.col("created_at")
    )
    sales_df = sales_lines(OverlayTableSource(raw, raw_sales_orders=orders_df)).dropna(
        subset="order_date"
    )
    recorded_date = F.greatest("created_at", "header_at").cast("date")
    days_late = F.datediff(recorded_date, F.last_day("order_date"))
    amount = F.col("extended_price_usd")
    monthly_df = sales_df.groupBy(
        month_number(F.col("order_date")).alias("year_month")
    ).agg(
        F.count("*").alias("line_count"),
        F.zeroifnull(F.sum(amount)).alias("revenue_usd"),
        F.count_if(days_late > 0).alias("late_lines"),
        F.zeroifnull(F.sum(F.when(days_late > 0, amount))).alias("late_revenue_usd"),
        F.greatest(F.max(days_late), F.lit(0)).alias("days_to_close"),
    )
    return monthly_df.withColumn("year_month", format_month(F.col("year_month")))


def daily_volume(
    orders_df: DataFrame, settings: RunSettings, weeks: int = 4, factor: int = 2
) -> DataFrame:
    """Compare each day's order count in the report years with a same-weekday baseline.

    ``usual_orders`` is the trailing average for that weekday over up to ``weeks`` preceding weeks
    within the report years. ``status`` is LOW or HIGH when the count is more than ``factor`` times
    below or above it, as happens when a batch is missing or loaded again. All other days are OK,
    including those in the first week, which have no baseline.
    """
    start_date = F.lit(settings.report_start)
    end_date = F.lit(settings.report_end)
    period_orders_df = orders_df.where(
        F.col("order_date").between(start_date, end_date)
    )
    date_spine_df = orders_df.sparkSession.range(1).select(
        F.explode(F.sequence(start_date, end_date)), F.lit(0)
    )
    daily_counts_df = (
        period_orders_df.select("order_date", F.lit(1).alias("orders"))
        .union(date_spine_df)
        .groupBy("order_date")
        .agg(F.sum("orders").alias("order_count"))
    )
    weekday_window = Window.partitionBy(F.weekday("order_date")).orderBy("order_date")
    count = F.col("order_count")
    baseline = F.col("usual_orders")
    status = F.when(count * factor < baseline, "LOW").when(
        count > baseline * factor, "HIGH"
    )
    with_baseline_df = daily_counts_df.withColumn(
        "usual_orders", F.avg(count).over(weekday_window.rowsBetween(-weeks, -1))
    )
    return with_baseline_df.withColumn("status", status.otherwise("OK"))

"""Monthly demand forecasting per product."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month, month_number
from tallyhouse.sources.scratch import materialize

# Exponential decay: a month's weight in a product's demand share halves every two years.
SHARE_HALF_LIFE_MONTHS = 24


def forecast_demand(
    lines: DataFrame, first_month: date, history_months: int, horizon: int = 6
) -> DataFrame:
    """Return forecast, baseline and actual units per product for the months after the history.

    ``lines`` must include ``order_date``. Most products' sales are too sparse to show seasonality,
    so seasonality and growth are estimated from total demand, which is then allocated by each
    product's recency-weighted share. The baseline is the product's monthly mean over the last
    year of history.
    """
    start_month = month_number(F.lit(first_month))
    month = F.col("month")
    demand = materialize(
        lines.withColumn("month", month_number(F.col("order_date")) - start_month)
        .where(month.between(0, history_months + horizon - 1))
        .where((F.col("quantity") > 0) & F.col("product_id").isNotNull())
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("units"))
    )
    in_history = month < history_months
    units_by_month = dict(
        demand.where(in_history).groupBy("month").sum("units").collect()
    )
    totals = [units_by_month.get(n, 0) for n in range(history_months)]
    weights = [2 ** (n / SHARE_HALF_LIFE_MONTHS) for n in range(history_months)]
    weighted_total = sum(weight * total for weight, total in zip(weights, totals))

    def sum_units_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("units")).otherwise(0))

    forecast_months = range(history_months, history_months + horizon)
    weighted_units = F.sum(F.col("units") * F.get(F.lit(weights), month))
    products = demand.groupBy("product_id").agg(
        F.try_divide(weighted_units, F.lit(weighted_total)).alias("share"),
        (sum_units_if(in_history & (month >= history_months - 12)) / 12).alias(
            "baseline_units"
        ),
        F.array(*(sum_units_if(month == n) for n in forecast_months)).alias("actuals"),
    )
    forecast_total = F.get(F.lit(project_totals(totals, horizon)), "step")
    return (
        products.where(F.col("share").isNotNull())
        .select("*", F.posexplode("actuals").alias("step", "actual_units"))
        .select(
            "product_id",
            format_month(start_month + history_months + F.col("step")).alias(
                "year_month"
            ),
            "actual_units",
            "baseline_units",
            F.round(F.col("share") * forecast_total, 4).alias("forecast_units"),
        )
    )


def project_totals(totals: Sequence[int], horizon: int) -> list[float]:
    """Forecast each month as its mean in prior years, adjusted for year-over-year growth.

    A calendar month with no history falls back to the mean of the series.
    """
    yoy_pairs = [
        (prior, current) for prior, current in zip(totals, totals[12:]) if prior
    ]
    yearly_growth = 1.0
    if yoy_pairs:
        yearly_growth = sum(current for _, current in yoy_pairs) / sum(
            prior for prior, _ in yoy_pairs
        )
    projected = []
    for month in range(len(totals), len(totals) + horizon):
        same_month_indices = range(month % 12, len(totals), 12)
        growth_adjusted = [
            totals[n] * yearly_growth ** ((month - n) // 12) for n in same_month_indices
        ]
        projected.append(fmean(growth_adjusted or totals))
    return projected

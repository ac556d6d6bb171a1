"""Alternatives to converting sales at the order date's exchange rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import growth, to_usd
from tallyhouse.operators.joins import join_as_of
from tallyhouse.settings import RunSettings
from tallyhouse.star.pricing import (
    BASE_CURRENCY,
    with_placeholder_lines,
    join_order_headers,
    with_fx_rate,
)


def convert_at_latest_rate(
    orders: DataFrame, lines: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert each foreign-currency order to USD at the latest daily rate as of its order date.

    An order that predates its currency's first rate gets a null USD value instead of a wrong one.
    """
    foreign_orders = orders.where(F.col("currency_code") != BASE_CURRENCY).select(
        "order_id", "currency_code", "order_date"
    )
    order_rates = join_as_of(
        foreign_orders, rates, "currency_code", "order_date", valid_from="rate_date"
    )
    return (
        join_order_headers(with_placeholder_lines(lines, foreign_orders), order_rates)
        .groupBy(*order_rates.columns)
        .agg(
            F.datediff("order_date", "rate_date").alias("rate_age_days"),
            F.sum("extended_price").alias("amount_local"),
            F.sum(to_usd(F.col("extended_price"), F.col("fx_rate"))).alias(
                "amount_usd"
            ),
        )
    )


def compute_constant_currency_growth(
    sales: DataFrame, rates: DataFrame, settings: RunSettings
) -> DataFrame:
    """Compute reported and constant-currency year-over-year growth for each territory.

    A line is restated at the rate of the same date in the prior year if both dates have a rate.
    """
    period_sales = (
        sales.dropna(subset="extended_price")
        .where(F.col("order_date").between(settings.report_start, settings.report_end))
        .withColumn("year_before", F.add_months("order_date", -12))
    )
    restated = to_usd(F.col("extended_price"), F.col("old_rate"))
    constant_usd = F.coalesce(
        F.when(F.col("day_rate").isNotNull(), restated), "extended_price_usd"
    )
    yearly_revenue = (
        with_fx_rate(period_sales, rates, "year_before", "old_rate")
        .groupBy("territory_id", F.year("order_date").alias("year"))
        .agg(
            F.sum("extended_price_usd").alias("revenue_usd"),
            F.sum(constant_usd).alias("constant_revenue_usd"),
        )
    )
    revenue = F.col("revenue_usd")
    constant_revenue = F.col("constant_revenue_usd")
    prior_revenue = F.col("prior_revenue_usd")
    prior_year_window = (
        Window.partitionBy("territory_id").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        yearly_revenue.withColumn(
            "prior_revenue_usd", F.max(revenue).over(prior_year_window)
        )
        .where(F.col("year") > settings.report_start.year)
        .select(
            "territory_id",
            "year",
            revenue,
            prior_revenue,
            constant_revenue,
            (revenue - constant_revenue).alias("fx_effect_usd"),
            growth(revenue, prior_revenue).alias("reported_growth"),
            growth(constant_revenue, prior_revenue).alias("constant_growth"),
        )
    )

"""Convert order lines to USD and compute their cost, profit and margin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL, fraction, ratio_or_zero, to_usd
from tallyhouse.operators.joins import join_group_summary
from tallyhouse.sources.exports import TableSource

BASE_CURRENCY = "USD"

# Source amounts used, along with quantity and FX rate, to derive a line's USD columns.
BOOKED_AMOUNTS = ("unit_price", "extended_price", "unit_cost_usd")

USD_COLUMNS = (
    "fx_rate",
    "unit_price_usd",
    "extended_price_usd",
    "standard_cost_usd",
    "gross_profit_usd",
    "gross_margin_pct",
)
SALES_LINE_COLUMNS = (
    "line_id",
    "order_id",
    "customer_id",
    "territory_id",
    "product_id",
    "order_date",
    "currency_code",
    "quantity",
    *USD_COLUMNS,
)


def daily_rates(rates: DataFrame, corrected: bool = True) -> DataFrame:
    """Return one valid ``fx_rate`` per foreign ``currency_code`` and ``rate_date``.

    Only positive rates are valid. Rates are deduplicated to prevent join fan-out, keeping the
    last one published for each day, or the first if ``corrected`` is false.
    """
    agg_func = F.max_by if corrected else F.min_by
    return (
        rates.where(
            (F.col("exchange_rate") > 0) & (F.col("to_currency") != BASE_CURRENCY)
        )
        .where(F.col("rate_date").isNotNull())
        .groupBy(F.col("to_currency").alias("currency_code"), "rate_date")
        .agg(agg_func("exchange_rate", "rate_id").alias("fx_rate"))
    )


def with_fx_rate(
    df: DataFrame,
    rates: DataFrame,
    date_column: str = "order_date",
    rate_column: str = "day_rate",
) -> DataFrame:
    """Add ``rate_column`` from :func:`daily_rates` by currency and date, or null if unmatched."""
    rate_lookup = rates.withColumnsRenamed(
        {"rate_date": date_column, "fx_rate": rate_column}
    )
    return join_group_summary(df, rate_lookup, ["currency_code", date_column])


def with_usd_amounts(lines: DataFrame) -> DataFrame:
    """Add the ``USD_COLUMNS`` to lines that already have their order's ``day_rate``.

    Amounts without a valid rate are treated as USD, with an ``fx_rate`` of 1. The
    ``dq_fx_missing`` check reports the impact of this fallback.
    """
    rate = F.col("day_rate")

    def convert_amount(column: str) -> Column:
        return F.when(rate.isNull(), F.col(column)).otherwise(
            to_usd(F.col(column), rate)
        )

    revenue = F.col("extended_price_usd")
    profit = F.col("gross_profit_usd")
    # Above this threshold a double has no decimals left to round, and exact rounding overflows.
    is_too_large = F.abs(fraction(profit, revenue)) > 1e13
    margin = F.when(is_too_large, fraction(profit, revenue)).otherwise(
        ratio_or_zero(profit, revenue, 4)
    )
    return (
        lines.withColumns(
            {
                "fx_rate": F.coalesce(rate, F.lit(1)),
                "unit_price_usd": convert_amount("unit_price"),
                "extended_price_usd": convert_amount("extended_price"),
                "standard_cost_usd": (F.col("unit_cost_usd") * F.col("quantity")).cast(
                    TOTAL
                ),
            }
        )
        .withColumn(
            "gross_profit_usd", (revenue - F.col("standard_cost_usd")).cast(TOTAL)
        )
        .withColumn("gross_margin_pct", margin)
    )


def is_cancelled() -> Column:
    """Return whether ``status`` is cancelled, ignoring ASCII case and surrounding spaces."""
    return F.col("status").rlike(r"(?i)\A *cancelled *\z").eqNullSafe(True)


def is_unconverted() -> Column:
    """Return whether a non-USD order is missing its FX rate after :func:`with_fx_rate`."""
    return ~F.col("currency_code").eqNullSafe(BASE_CURRENCY) & F.isnull("day_rate")


def join_order_headers(
    lines: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join lines to their order headers, keeping the line's ``created_at``."""
    return lines.join(orders.drop("created_at"), "order_id", how)


def with_placeholder_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Append one null placeholder line per order, so that an inner join keeps every order.

    An outer join would do the same, but Spark cannot split skewed partitions on its nullable side.
    """
    return lines.unionByName(orders.select("order_id"), allowMissingColumns=True)


def sales_lines(raw: TableSource, keep_orphans: bool = False) -> DataFrame:
    """Return order lines with their header columns and USD amounts, regardless of order status.

    Lines without a matching order are dropped, or kept unconverted if ``keep_orphans`` is true.
    Spark prunes any columns that the caller does not use.
    """
    orders = with_fx_rate(
        raw.read("raw_sales_orders"), daily_rates(raw.read("raw_exchange_rates"))
    )
    how = "left" if keep_orphans else "inner"
    return with_usd_amounts(
        join_order_headers(raw.read("raw_sales_order_lines"), orders, how)
    )

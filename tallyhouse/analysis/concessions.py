"""Revenue lost to discounts and returns.

``sales`` is always a DataFrame with the schema of :func:`tallyhouse.star.pricing.sales_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY, fraction, to_usd


def summarize_discounts_by_employee(sales: DataFrame) -> DataFrame:
    """Aggregate discounts and losses on below-cost sales by employee and order year.

    A line's discount is quantity times unit price minus its extended price, regardless of the
    recorded discount percentage. Returns and lines missing either price are excluded.
    """
    line_discount = F.col("quantity") * F.col("unit_price") - F.col("extended_price")
    revenue = F.sum("extended_price_usd")
    discount = F.sum("discount")
    profit = F.col("gross_profit_usd")
    return (
        sales.dropna(subset=["unit_price", "extended_price"])
        .where(F.col("quantity") > 0)
        .withColumn("discount", to_usd(line_discount.cast(MONEY), F.col("fx_rate")))
        .groupBy("employee_id", F.year("order_date").alias("year"))
        .agg(
            F.count("*").alias("line_count"),
            revenue.alias("revenue_usd"),
            discount.alias("discount_usd"),
            fraction(discount, revenue + discount).alias("discount_rate"),
            F.count_if(profit < 0).alias("below_cost_lines"),
            _sum_if(-profit, where=profit < 0).alias("below_cost_loss_usd"),
        )
    )


def summarize_returns_by_product(sales: DataFrame) -> DataFrame:
    """Aggregate units sold, units returned and refunds for each product with returns.

    A return is a line with a negative quantity. The marts only report sales net of returns.
    """
    quantity = F.col("quantity")
    sold = _sum_if(quantity, where=quantity > 0)
    returned = _sum_if(-quantity, where=quantity < 0)
    return (
        sales.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            sold.alias("units_sold"),
            returned.alias("units_returned"),
            fraction(returned, sold).alias("return_rate"),
            _sum_if(-F.col("extended_price_usd"), where=quantity < 0).alias(
                "refunded_usd"
            ),
        )
        .where(F.col("units_returned") > 0)
    )


def _sum_if(value: Column, where: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(where, value)))

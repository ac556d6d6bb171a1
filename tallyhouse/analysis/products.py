"""Product revenue rankings, price-volume analysis and market basket analysis.

``sales`` is always a DataFrame with the schema of :func:`tallyhouse.star.pricing.sales_lines`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import fraction, ratio
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.ranged_window import RangedWindow
from tallyhouse.sources.scratch import materialize

# Cumulative revenue cutoffs for classes A and B. Each includes the product that reaches its cutoff.
A_PERCENT, B_PERCENT = 80, 95


def get_top_products_per_customer(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each customer's ``top_n`` products by revenue, with their share of its total.

    Spark applies the per-customer limit within each task before the window shuffle, and customer
    totals use an aggregation, so no task processes all products of a high-volume customer.
    """
    purchases = (
        sales.dropna(subset=["customer_id", "product_id", "extended_price"])
        .groupBy("customer_id", "product_id")
        .agg(F.sum("extended_price_usd").alias("revenue_usd"))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("revenue_usd"), "product_id"
    )
    ranked = purchases.withColumn("position", F.row_number().over(rank_window))
    totals = purchases.groupBy("customer_id").agg(F.sum("revenue_usd").alias("total"))
    share = fraction(F.col("revenue_usd"), F.col("total")).alias("share_of_customer")
    return (
        ranked.where(F.col("position") <= top_n)
        .join(totals, "customer_id")
        .select("customer_id", "position", "product_id", "revenue_usd", share)
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, adding cumulative share and ABC class."""
    revenue = F.col("revenue_usd")
    product_revenue = materialize(
        sales.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(F.sum("extended_price_usd").alias("revenue_usd"))
        .where(revenue > 0)
    )
    window = RangedWindow(product_revenue, [-revenue, "product_id"])
    ranked = window.running_sums(
        product_revenue, {"position": F.lit(1), "reached": revenue}
    )
    total = F.col("reached_overall")
    scaled_preceding_revenue = (F.col("reached") - revenue) * 100
    abc_class = (
        F.when(scaled_preceding_revenue < total * A_PERCENT, "A")
        .when(scaled_preceding_revenue < total * B_PERCENT, "B")
        .otherwise("C")
    )
    share = fraction(F.col("reached"), total).alias("cumulative_share")
    return ranked.select(
        "product_id", "position", revenue, share, abc_class.alias("abc_class")
    )


def compute_revenue_bridge(
    sales: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four effects.

    A product sold in both years has a volume effect (the change in units at the prior year's
    average price) and a price effect (the remainder). Other products count as new or lost.
    Returns are excluded.
    """

    def sum_for_year(column: str, target_year: int) -> Column:
        return F.sum(F.when(F.year("order_date") == target_year, F.col(column)))

    product_totals = (
        sales.dropna(subset=["product_id", "extended_price"])
        .where(F.col("order_date").between(date(year - 1, 1, 1), date(year, 12, 31)))
        .where(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(
            sum_for_year("quantity", year - 1).alias("old_units"),
            sum_for_year("quantity", year).alias("new_units"),
            sum_for_year("extended_price_usd", year - 1).alias("old"),
            sum_for_year("extended_price_usd", year).alias("new"),
        )
    )
    prior_revenue = F.col("old")
    revenue = F.col("new")
    prior_units = F.col("old_units")
    volume_effect = ratio(
        (F.col("new_units") - prior_units) * prior_revenue, prior_units, 2
    )
    bridge_cols = {
        f"revenue_{year - 1}_usd": prior_revenue,
        "volume_effect_usd": volume_effect,
        "price_effect_usd": revenue - prior_revenue - volume_effect,
        "new_products_usd": F.when(prior_revenue.isNull(), revenue),
        "lost_products_usd": F.when(revenue.isNull(), -prior_revenue),
        f"revenue_{year}_usd": revenue,
    }
    return (
        product_totals.join(products, "product_id", "left")
        .groupBy("category_id")
        .agg(
            *(
                F.zeroifnull(F.sum(amount)).alias(name)
                for name, amount in bridge_cols.items()
            )
        )
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Find product sets that appear in at least ``min_orders`` orders, with support and lift.

    Lift is the ratio of observed support to the support expected if the products were independent.
    """
    itemsets = frequent_itemsets(
        lines.select("order_id", "product_id"), min_orders, max_size
    )
    n_baskets = F.lit(itemsets.basket_count)
    support = fraction(F.col("baskets"), n_baskets)
    expected_support = F.aggregate(
        "item_baskets", F.lit(1.0), lambda acc, n: acc * fraction(n, n_baskets)
    )
    return itemsets.sets.select(
        *(F.get("items", i).alias(f"product_{i + 1}") for i in range(max_size)),
        F.size("items").alias("bundle_size"),
        F.col("baskets").alias("order_count"),
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )

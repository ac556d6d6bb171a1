"""Checks for dropped, mispriced or misattributed sales."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_group_summary
from tallyhouse.operators.ordering import exact_quantiles
from tallyhouse.sources.exports import TableSource
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.star.derived import DerivedStar
from tallyhouse.star.pricing import (
    daily_rates,
    is_cancelled,
    is_unconverted,
    with_usd_amounts,
    with_placeholder_lines,
    join_order_headers,
    with_fx_rate,
)

PASSED_LINES = "passed_order_lines"
QUARANTINED_LINES = "quarantined_order_lines"
ERROR_FLAGS = ("no_order", "no_product", "missing_amount", "wrong_total")
TOTAL_TOLERANCE = Decimal("0.01")


def find_unconverted_sales(raw: TableSource) -> DataFrame:
    """Summarize foreign sales treated as USD for lack of a valid FX rate, by currency and day.

    Filters down to the few affected orders before joining their lines.
    """
    rates_df = raw.read("raw_exchange_rates")
    unconverted_df = with_fx_rate(
        raw.read("raw_sales_orders"), daily_rates(rates_df)
    ).where(is_unconverted())
    rate_keys = ["currency_code", "order_date"]
    totals_df = (
        join_order_headers(
            raw.read("raw_sales_order_lines"),
            materialize(unconverted_df.select("order_id", *rate_keys)),
        )
        .groupBy(*rate_keys)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("extended_price").alias("unconverted_amount"),
        )
    )
    published_rates_df = rates_df.selectExpr(
        "to_currency AS currency_code",
        "rate_date AS order_date",
        "true AS is_published",
    ).distinct()
    reason = (
        F.when(F.isnull("currency_code"), "no_currency")
        .when(F.isnull("order_date"), "no_date")
        .when(F.col("is_published"), "bad_rate")
        .otherwise("no_rate")
    )
    return totals_df.join(published_rates_df, rate_keys, "left").select(
        *rate_keys,
        reason.alias("reason"),
        "line_count",
        "order_count",
        "unconverted_amount",
    )


def reconcile_revenue(sales_df: DataFrame) -> DataFrame:
    """Split each order year's reported revenue into three suspect categories and a valid remainder.

    Each amount is assigned to the first matching category: an extra duplicate of a line, a
    cancelled order, or a foreign-currency amount treated as USD.
    """
    category = F.when(is_cancelled(), "cancelled").when(is_unconverted(), "unconverted")
    amount = F.col("extended_price_usd")
    row_count = F.col("count")
    lines_df = (
        sales_df.dropna(subset="extended_price")
        .withColumns(
            {"year": F.year("order_date"), "kind": category.otherwise("sound")}
        )
        .groupBy("order_id", "line_id", "year", "kind", amount)
        .count()
    )
    return lines_df.groupBy("year").agg(
        F.sum(amount * row_count).alias("reported_usd"),
        F.sum(amount * (row_count - 1)).alias("copies_usd"),
        *(
            F.sum(F.when(F.col("kind") == name, amount).otherwise(0)).alias(
                f"{name}_usd"
            )
            for name in ("cancelled", "unconverted", "sound")
        ),
    )


def flag_invalid_lines(raw: TableSource) -> DataFrame:
    """Return every order line with the four ``ERROR_FLAGS`` columns, which are never null.

    Product returns, zero quantities, free goods and duplicate rows are not errors.
    """
    orders_df = raw.read("raw_sales_orders").selectExpr("order_id", "true AS has_order")
    products_df = raw.read("raw_products").selectExpr(
        "product_id", "true AS has_product"
    )
    lines_df = raw.read("raw_sales_order_lines")
    amount_columns = ("quantity", "unit_price", "extended_price", "unit_cost_usd")
    discount = F.coalesce("discount_pct", F.lit(Decimal(0)))
    expected_total = F.col("quantity") * F.col("unit_price") * (1 - discount)
    is_total_mismatch = (
        F.abs(F.col("extended_price") - expected_total) > TOTAL_TOLERANCE
    )
    return (
        lines_df.join(products_df, "product_id", "left")
        .join(orders_df, "order_id", "left")
        .select(
            *lines_df.columns,
            F.isnull("has_order").alias("no_order"),
            F.isnull("has_product").alias("no_product"),
            F.greatest(*map(F.isnull, amount_columns)).alias("missing_amount"),
            is_total_mismatch.eqNullSafe(True).alias("wrong_total"),
        )
    )


def quarantine_lines(raw: TableSource, store: TableStore) -> DataFrame:
    """Write valid and invalid lines to separate tables, and return one row per invalid line.

    Rows sharing a ``line_id`` are exact duplicates, so an anti join on the quarantined IDs yields
    the valid rows. As long as the quarantine table is small, Spark broadcasts it and writes the
    valid rows without a shuffle.
    """
    store.replace(
        QUARANTINED_LINES, flag_invalid_lines(raw).where(F.greatest(*ERROR_FLAGS))
    )
    quarantined_df = store.read(QUARANTINED_LINES)
    lines_df = raw.read("raw_sales_order_lines")
    store.replace(PASSED_LINES, lines_df.join(quarantined_df, "line_id", "left_anti"))
    invalid_df = quarantined_df.groupBy("line_id", "order_id", *ERROR_FLAGS).agg(
        F.count("*").alias("copies")
    )
    return invalid_df.select("line_id", "order_id", "copies", *ERROR_FLAGS)


def find_territory_mismatches(raw: TableSource) -> DataFrame:
    """Summarize orders and revenue booked outside the customer's territory, by territory pair."""
    territory_keys = ("order_territory_id", "customer_territory_id")
    customers_df = raw.read("raw_customers").selectExpr(
        "customer_id", f"territory_id AS {territory_keys[1]}"
    )
    mismatched_orders_df = materialize(
        raw.read("raw_sales_orders")
        .withColumnRenamed("territory_id", territory_keys[0])
        .join(customers_df, "customer_id")
        .where(F.col(territory_keys[0]) != F.col(territory_keys[1]))
        .select("order_id", "order_date", "currency_code", *territory_keys)
    )
    lines_df = with_placeholder_lines(
        raw.read("raw_sales_order_lines"), mismatched_orders_df
    )
    orders_with_fx_df = with_fx_rate(
        mismatched_orders_df, daily_rates(raw.read("raw_exchange_rates"))
    )
    totals_df = (
        with_usd_amounts(join_order_headers(lines_df, orders_with_fx_df))
        .groupBy(*territory_keys)
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("extended_price_usd").alias("revenue_usd"),
        )
    )
    territories_df = DerivedStar(raw).table(
        "dim_territory", "territory_id", "is_domestic"
    )
    is_domestic_conflict = F.col("booked_at_home") != F.col("customer_at_home")
    return (
        totals_df.join(
            territories_df.toDF(territory_keys[0], "booked_at_home"),
            territory_keys[0],
            "left",
        )
        .join(
            territories_df.toDF(territory_keys[1], "customer_at_home"),
            territory_keys[1],
            "left",
        )
        .select(
            *territory_keys,
            "order_count",
            "revenue_usd",
            is_domestic_conflict.alias("domestic_conflict"),
        )
    )


def find_price_outliers(
    sales_df: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their product's median.

    Such prices come from data entry errors and missing exchange rates. Lines are deduplicated
    first, and products with fewer than ``min_lines`` lines are skipped.
    """
    price = F.col("unit_price_usd")
    median = F.col("median_price_usd")
    priced_lines_df = sales_df.where(F.col("product_id").isNotNull() & (price > 0))
    prices_df = materialize(
        priced_lines_df.select("line_id", "product_id", price).distinct()
    )
    medians_df = (
        exact_quantiles(
            prices_df, "unit_price_usd", {"median_price_usd": 50}, by=["product_id"]
        )
        .select("product_id", median, F.col("value_count").alias("product_lines"))
        .where(F.col("product_lines") >= min_lines)
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    flagged_df = join_group_summary(
        prices_df, medians_df, ["product_id"], "inner"
    ).withColumn("direction", direction)
    return flagged_df.where(F.col("direction").isNotNull())

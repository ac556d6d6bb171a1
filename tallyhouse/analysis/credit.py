"""Detection of orders placed while a customer's unshipped orders exceeded its credit limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.frames import union_all
from tallyhouse.incremental.versions import get_latest_versions
from tallyhouse.star.pricing import is_cancelled


def find_credit_overruns(
    orders: DataFrame, sales: DataFrame, versions: DataFrame
) -> DataFrame:
    """Find the order dates on which a customer's open order value exceeded its credit limit.

    A non-cancelled order is open from its order date until it ships. The limit comes from the
    customer's latest record in ``versions`` as of the end of the day; with no limit there is no
    overrun. Orders, shipments and limits are aggregated by customer and day before computing
    running totals and forward-filling limits, so window partition size is bounded by the number
    of days regardless of order volume.
    """
    daily_keys = ("customer_id", "day")
    limits = get_latest_versions(
        versions.selectExpr(
            "customer_id",
            "date(created_at) AS day",
            "created_at",
            "update_id",
            "credit_limit_usd",
        ),
        *daily_keys,
    )
    events = [
        orders.selectExpr("customer_id", "order_date AS day", "true AS has_ordered"),
        # Use NaN as the sentinel for a version with no limit, since no amount compares greater.
        limits.selectExpr(
            *daily_keys, "nvl(credit_limit_usd, double('NaN')) AS new_limit"
        ),
        _build_open_order_deltas(orders, sales),
    ]
    daily_events = (
        union_all(events)
        .dropna(subset=daily_keys)
        .groupBy(*daily_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("orders", "amount")),
            *(F.max(name).alias(name) for name in ("has_ordered", "new_limit")),
        )
    )
    running_window = Window.partitionBy("customer_id").orderBy("day")
    balances = daily_events.select(
        "customer_id",
        F.col("day").alias("order_date"),
        F.zeroifnull(F.sum("orders").over(running_window)).alias("open_orders"),
        F.zeroifnull(F.sum("amount").over(running_window))
        .cast("double")
        .alias("exposure_usd"),
        F.last("new_limit", ignorenulls=True)
        .over(running_window)
        .alias("credit_limit_usd"),
        "has_ordered",
    )
    return balances.where("has_ordered AND exposure_usd > credit_limit_usd").drop(
        "has_ordered"
    )


def _build_open_order_deltas(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Emit order count and line amount deltas on the order date, and negated on the ship date."""
    order_cols = ("customer_id", "status", "order_date", "shipped_date")
    order_measures = union_all(
        [
            orders.selectExpr(*order_cols, "1 AS orders"),
            sales.selectExpr(*order_cols, "extended_price_usd AS amount"),
        ]
    )
    stack_expr = "stack(2, order_date, orders, amount, shipped_date, -orders, -amount)"
    return (
        order_measures.where(~is_cancelled())
        .where(
            "order_date IS NOT NULL AND (shipped_date IS NULL OR shipped_date > order_date)"
        )
        .selectExpr("customer_id", f"{stack_expr} AS (day, orders, amount)")
    )

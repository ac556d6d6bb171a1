"""SCD Type 2 customer history, order status transitions and point-in-time sales analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import union_all
from tallyhouse.incremental.versions import get_latest_versions
from tallyhouse.operators.joins import join_as_of
from tallyhouse.operators.ranged_window import RangedWindow
from tallyhouse.sources.scratch import materialize
from tallyhouse.star.pricing import with_usd_amounts, join_order_headers, with_fx_rate

TRACKED_COLUMNS = ("company_name", "territory_id", "is_active")


def build_customer_history(
    customers: DataFrame,
    updates: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build SCD Type 2 customer history, with a new row whenever ``tracked_columns`` change.

    ``valid_to`` is exclusive and equals the next version's ``valid_from``.
    """
    changes, window = _detect_changes(
        customers, updates, "customer_id", tracked_columns
    )
    versions = window.row_number(changes.drop("earlier"), "version_no")
    return window.lead(versions, "valid_from", "valid_to").select(
        "customer_id",
        "version_no",
        "values.*",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def summarize_status_transitions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Count each order status transition, with the average and maximum calendar days it took."""
    changes, window = _detect_changes(orders, updates, "order_id", ["status"])
    transitions = (
        window.lag(changes, "valid_from", "since")
        .dropna(subset="since")
        .selectExpr(
            "earlier.status AS from_status",
            "values.status AS to_status",
            "datediff(valid_from, since) AS days",
        )
    )
    return transitions.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def compute_revenue_by_historical_territory(
    orders: DataFrame, lines: DataFrame, rates: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate yearly revenue by the customer's territory as of the order date.

    ``moved_revenue_usd`` is the portion from customers who are now in a different territory.
    """
    current = history.where("is_current").selectExpr(
        "customer_id", "territory_id AS territory_now"
    )
    is_last_of_day = F.col("is_current") | (
        F.to_date("valid_to") > F.to_date("valid_from")
    )
    daily_history = history.where(is_last_of_day).select(
        "customer_id", F.to_date("valid_from").alias("first_day"), "territory_id"
    )
    headers = orders.select("order_id", "customer_id", "order_date", "currency_code")
    orders_with_territory = join_as_of(
        headers,
        daily_history.join(current, "customer_id"),
        "customer_id",
        "order_date",
        "first_day",
    )
    has_moved = ~F.col("territory_id").eqNullSafe(F.col("territory_now"))
    return (
        with_usd_amounts(
            join_order_headers(lines, with_fx_rate(orders_with_territory, rates))
        )
        .groupBy("territory_id", F.year("order_date").alias("year"))
        .agg(
            F.sum("extended_price_usd").alias("revenue_usd"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum(F.when(has_moved, F.col("extended_price_usd"))).alias(
                "moved_revenue_usd"
            ),
        )
    )


def _detect_changes(
    initial_snapshot: DataFrame,
    updates: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
) -> tuple[DataFrame, RangedWindow]:
    """Return the versions whose tracked columns changed, and the window that orders them.

    ``values`` holds the tracked columns and ``earlier`` their previous values. Versions with the
    same key and timestamp are deduplicated to the latest one. The window distributes even a single
    key's versions across many tasks.
    """
    all_versions = union_all([initial_snapshot, updates]).select(
        key, "created_at", "update_id", F.struct(*tracked_columns).alias("values")
    )
    deduplicated = get_latest_versions(all_versions, key, "created_at")
    versions = materialize(
        deduplicated.selectExpr(key, "created_at AS valid_from", "values")
    )
    window = RangedWindow(versions, ["valid_from"], partition_by=[key])
    with_previous = window.lag(versions, "values", "earlier")
    return materialize(with_previous.where("NOT values <=> earlier")), window

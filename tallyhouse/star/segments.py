"""Segment customers by revenue into the top 10%, the next 30% and the rest."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL
from tallyhouse.operators.ordering import exact_quantiles
from tallyhouse.sources.exports import TableSource
from tallyhouse.sources.scratch import materialize
from tallyhouse.star.pricing import sales_lines

# Segments from highest to lowest, and the customer revenue percentiles that separate them.
ENTERPRISE = "Enterprise"
MID_MARKET = "Mid-Market"
SMB = "SMB"
THRESHOLD_PERCENTS = {"p60_usd": 60, "p90_usd": 90}


@dataclass(frozen=True)
class Segmentation:
    """Revenue and segment per customer, plus the two thresholds (None if there are no sales)."""

    customers: DataFrame
    thresholds: dict[str, Decimal | None]


def customer_revenue(raw: TableSource) -> DataFrame:
    """Return ``total_revenue_usd`` per ``customer_id``.

    Lines without an order or customer are grouped under a null ``customer_id``.
    """
    return (
        sales_lines(raw, keep_orphans=True)
        .groupBy("customer_id")
        .agg(F.sum("extended_price_usd").alias("total_revenue_usd"))
    )


def revenue_segment(revenue: Column) -> Column:
    """Map ``revenue`` to a segment using the row's threshold columns. Null maps to the lowest."""
    p60, p90 = map(F.col, THRESHOLD_PERCENTS)
    return (
        F.when(revenue >= p90, ENTERPRISE)
        .when(revenue >= p60, MID_MARKET)
        .otherwise(SMB)
    )


def segment_customers(revenue: DataFrame) -> Segmentation:
    """Segment the output of :func:`customer_revenue` by exact revenue percentiles."""
    revenue = materialize(revenue)
    (quantiles,) = exact_quantiles(
        revenue, "total_revenue_usd", THRESHOLD_PERCENTS
    ).collect()
    thresholds = {name: quantiles[name] for name in THRESHOLD_PERCENTS}
    threshold_columns = {
        name: F.lit(amount).cast(TOTAL) for name, amount in thresholds.items()
    }
    segment = revenue_segment(F.col("total_revenue_usd")).alias("customer_segment")
    return Segmentation(
        revenue.withColumns(threshold_columns).select("*", segment), thresholds
    )

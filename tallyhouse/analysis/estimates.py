"""Approximate quantiles and distinct counts computed from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.settings import RunSettings
from tallyhouse.sources.scratch import materialize
from tallyhouse.star.segments import (
    ENTERPRISE,
    MID_MARKET,
    SMB,
    THRESHOLD_PERCENTS,
    revenue_segment,
)

# 2^14 registers (8 kB) keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14

# Spark bounds a quantile's rank error by n / accuracy. These values leave a margin below the
# documented bounds of n / 10,000 for thresholds and n / 1,000 for order values.
_THRESHOLD_ACCURACY = 25_000
_ORDER_VALUE_ACCURACY = 2_500

_GRAINS = {
    "month": ("year", "month", "territory_id"),
    "year": ("year", "territory_id"),
    "territory": ("territory_id",),
    "all": (),
}


def estimate_segment_thresholds(customer_revenue: DataFrame) -> DataFrame:
    """Return one row of segment thresholds (rank error <= n / 10,000) and segment sizes."""
    revenue = F.col("total_revenue_usd")
    totals = materialize(customer_revenue.select(revenue.cast("double")).dropna())
    percentiles = [percent / 100 for percent in THRESHOLD_PERCENTS.values()]
    # The estimate is non-deterministic, so collect it once before counting customers per segment.
    ((quantiles,),) = totals.agg(
        F.percentile_approx(revenue, percentiles, _THRESHOLD_ACCURACY)
    ).collect()
    thresholds = {
        name: F.lit(quantiles[i] if quantiles else None).cast("double")
        for i, name in enumerate(THRESHOLD_PERCENTS)
    }
    segments = {
        "enterprise_count": ENTERPRISE,
        "mid_market_count": MID_MARKET,
        "smb_count": SMB,
    }
    return totals.withColumns(thresholds).agg(
        F.count("*").alias("total_count"),
        *(threshold.alias(name) for name, threshold in thresholds.items()),
        *(
            F.count_if(revenue_segment(revenue) == segment).alias(name)
            for name, segment in segments.items()
        ),
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order values by territory and year (rank error <= n / 1,000)."""
    percentiles = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
    quantiles = F.percentile_approx(
        "value", list(percentiles.values()), _ORDER_VALUE_ACCURACY
    )
    return (
        sales.dropna(subset="extended_price")
        .groupBy("order_id", "territory_id", F.year("order_date").alias("year"))
        .agg(F.sum("extended_price_usd").cast("double").alias("value"))
        .groupBy("territory_id", "year")
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
            F.max("value").alias("max_usd"),
        )
    )


def build_monthly_sketches(
    orders: DataFrame, lines: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build line counts and HyperLogLog sketches of orders and customers by month and territory."""
    line_counts = lines.groupBy("order_id").agg(F.count("*").alias("lines"))
    return (
        orders.where(
            F.col("order_date").between(settings.report_start, settings.report_end)
        )
        .join(line_counts, "order_id")
        .withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
        .groupBy(*_GRAINS["month"])
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_agg("order_id", _SKETCH_BITS).alias("orders"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers at four grains.

    Only the output of :func:`build_monthly_sketches` is needed.
    """
    group_cols = _GRAINS["month"]
    rollup_level = sum(F.grouping(column).cast("int") for column in group_cols)
    rolled_up = sketches.groupingSets(list(_GRAINS.values()), *group_cols).agg(
        F.get(F.lit(list(_GRAINS)), rollup_level).alias("grain"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    return rolled_up.select(
        "grain", *group_cols, "line_count", "approx_orders", "approx_customers"
    )

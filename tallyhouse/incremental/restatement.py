"""Restatement of one year of stored sales after exchange rate corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.store import TableStore
from tallyhouse.star.pricing import (
    BOOKED_AMOUNTS,
    SALES_LINE_COLUMNS,
    with_usd_amounts,
    with_fx_rate,
)

BOOKED_SALES = "booked_sales"


def write_booked_sales(store: TableStore, lines: DataFrame, rates: DataFrame) -> None:
    """Convert order lines to USD at ``rates`` and write them partitioned by year.

    ``lines`` must already be joined to their headers. Each row keeps its local currency amounts,
    so it can be restated without other tables, and its originally booked revenue, so a
    restatement can be audited.
    """
    booked_sales = with_usd_amounts(with_fx_rate(lines, rates)).select(
        *SALES_LINE_COLUMNS,
        *BOOKED_AMOUNTS,
        F.col("extended_price_usd").alias("first_booked_usd"),
        F.year("order_date").alias("year"),
    )
    store.replace(BOOKED_SALES, booked_sales, partition_by=["year"])


def restate_year(store: TableStore, year: int, rates: DataFrame) -> None:
    """Recompute a year's USD amounts at ``rates``, reading and overwriting only that partition."""
    lines = store.read(BOOKED_SALES).where(F.col("year") == year)
    store.replace_partitions(BOOKED_SALES, with_usd_amounts(with_fx_rate(lines, rates)))


def summarize_restatement(store: TableStore) -> DataFrame:
    """Return total and restated line counts, and revenue before and after restatement, by year."""
    original_usd = F.col("first_booked_usd")
    current_usd = F.col("extended_price_usd")
    return (
        store.read(BOOKED_SALES)
        .groupBy("year")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~original_usd.eqNullSafe(current_usd)).alias("restated_lines"),
            F.sum(original_usd).alias("revenue_before_usd"),
            F.sum(current_usd).alias("revenue_after_usd"),
        )
    )

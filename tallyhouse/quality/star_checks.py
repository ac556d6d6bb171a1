"""Data-quality checks on the star schema and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.operators.ordering import exact_quantiles
from tallyhouse.quality.findings import OK, WARN
from tallyhouse.settings import RunSettings
from tallyhouse.sources.scratch import materialize
from tallyhouse.star.schemas import FACT, surrogate_key
from tallyhouse.star.stored import Star

# Foreign keys required on every sale. shipped_date_key is legitimately null for unshipped orders.
REQUIRED_KEYS = (
    "date_key",
    "customer_key",
    "product_key",
    "employee_key",
    "territory_key",
    "currency_key",
)

_MARGIN_PERCENTS = {"min_margin": 0, "p25": 25, "p50": 50, "p75": 75, "max_margin": 100}


def null_foreign_keys(star: Star) -> DataFrame:
    """Count nulls in each of the fact table's required foreign keys in a single pass."""
    null_counts = (F.count_if(F.isnull(key)).alias(key) for key in REQUIRED_KEYS)
    sales_df = star.table(FACT, *REQUIRED_KEYS)
    return null_foreign_keys_from_stats(
        sales_df.agg(F.count("*").alias("row_count"), *null_counts)
    )


def null_foreign_keys_from_stats(stats_df: DataFrame) -> DataFrame:
    """Build the :func:`null_foreign_keys` result from the fact table's :func:`key_statistics`."""
    counts_df = stats_df.withColumnRenamed("row_count", "fact_rows")
    status = F.when(F.col("null_count") == 0, OK).otherwise(WARN).alias("status")
    per_key_df = counts_df.unpivot(
        "fact_rows", REQUIRED_KEYS, "fk_column", "null_count"
    )
    return per_key_df.select("fk_column", "null_count", "fact_rows", status)


def margin_distribution(star: Star) -> DataFrame:
    """Return the count, minimum, quartiles and maximum of the line margins.

    Margins have four decimal places, so their histogram is small. Using it gives exact quartiles
    and avoids merging every task's quantile sketch in a single task.
    """
    margin_column = "gross_margin_pct"
    histogram_df = materialize(
        star.table(FACT, margin_column).groupBy(margin_column).count()
    )
    return exact_quantiles(
        histogram_df, margin_column, _MARGIN_PERCENTS, weight="count"
    )


def segment_sizes(star: Star) -> DataFrame:
    """Count customers per segment. Customers without order lines have a null segment."""
    segments_df = star.table("dim_customer", "customer_segment")
    return segments_df.groupBy("customer_segment").agg(
        F.count("*").alias("customer_count")
    )


def key_statistics(table: DataFrame) -> DataFrame:
    """Return one row with the table's row count and its first column's distinct count and range.

    Surrogate keys are dense, so bitmaps count them exactly while shuffling about one bit per key.
    For the fact table, the same pass also counts nulls in each required foreign key.
    """
    key = table.columns[0]
    required_keys = REQUIRED_KEYS if key == surrogate_key(FACT) else ()
    buckets_df = table.groupBy(F.bitmap_bucket_number(key)).agg(
        F.count("*").alias("rows"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias(
            "keys"
        ),
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        *(F.count_if(F.isnull(name)).alias(name) for name in required_keys),
    )
    return buckets_df.agg(
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.zeroifnull(F.sum("keys")).alias("distinct_keys"),
        F.min("low").alias("min_key"),
        F.max("high").alias("max_key"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in required_keys),
    )


def month_coverage(monthly_mart_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Classify each month in the report years or the mart as present, missing or unexpected."""
    months = (
        {"year_month": f"{year}-{month:02d}", "is_expected": True}
        for year in settings.report_years
        for month in range(1, 13)
    )
    spark = monthly_mart_df.sparkSession
    expected_df = create_literal_df(
        spark, months, "year_month string, is_expected boolean"
    )
    actual_df = monthly_mart_df.where(F.col("year_month").isNotNull()).withColumn(
        "is_found", F.lit(True)
    )
    coverage = (
        F.when(F.isnull("is_found"), "missing")
        .when(F.isnull("is_expected"), "unexpected")
        .otherwise("present")
    )
    return (
        expected_df.join(actual_df, "year_month", "full")
        .select(
            "year_month",
            coverage.alias("coverage"),
            "total_revenue_usd",
            "yoy_growth_pct",
        )
        .orderBy("year_month")
    )

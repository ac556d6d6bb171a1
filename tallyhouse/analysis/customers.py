"""Customer purchase trends and duplicate account detection.

``sales`` is always a DataFrame with the schema of :func:`tallyhouse.star.pricing.sales_lines`.
To avoid skew, windows run over monthly or yearly totals rather than order lines, so even a
high-volume customer has only a few dozen rows.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month, month_number
from tallyhouse.functions.money import fraction, growth
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_group_summary
from tallyhouse.operators.ordering import exact_quantiles
from tallyhouse.settings import RunSettings
from tallyhouse.sources.scratch import materialize
from tallyhouse.star.segments import THRESHOLD_PERCENTS, revenue_segment

INACTIVE = "Inactive"
MIN_PHONE_DIGITS = 7


def filter_reportable_sales(sales: DataFrame, settings: RunSettings) -> DataFrame:
    """Keep sales with a non-null customer id and an order date in the reporting period."""
    in_period = F.col("order_date").between(settings.report_start, settings.report_end)
    return sales.where(F.col("customer_id").isNotNull() & in_period)


def compute_monthly_trend(sales: DataFrame, settings: RunSettings) -> DataFrame:
    """Compute each customer's monthly revenue, rolling totals and growth since its first sale.

    Months without sales are zero-filled, so row offsets correspond to calendar months, unlike in
    the monthly mart.
    """
    month = F.col("month")
    revenue = F.col("revenue_usd")
    months = F.sequence("first_month", month_number(F.lit(settings.report_end)))
    gap_filled = (
        _aggregate_monthly_revenue(sales, settings)
        .groupBy("customer_id")
        .agg(
            F.min(month).alias("first_month"),
            F.map_from_entries(F.collect_list(F.struct(month, revenue))).alias("sold"),
        )
        .select("customer_id", "sold", F.explode(months).alias("month"))
        .select(
            "customer_id",
            month,
            F.zeroifnull(F.col("sold")[month]).alias("revenue_usd"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    ytd_window = Window.partitionBy("customer_id", F.floor(month / 12)).orderBy(month)
    prior_revenue = F.lag(revenue, 12).over(customer_window)
    return gap_filled.select(
        "customer_id",
        format_month(month).alias("year_month"),
        revenue,
        F.sum(revenue)
        .over(customer_window.rowsBetween(-2, 0))
        .alias("rolling_3m_revenue_usd"),
        F.sum(revenue).over(ytd_window).alias("ytd_revenue_usd"),
        prior_revenue.alias("prior_year_revenue_usd"),
    ).withColumn("yoy_growth_pct", growth(revenue, F.col("prior_year_revenue_usd")))


def compute_cohort_retention(sales: DataFrame, settings: RunSettings) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by month of first purchase."""
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    activity = (
        _aggregate_monthly_revenue(sales, settings)
        .withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("revenue_usd").alias("revenue_usd"),
        )
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return activity.withColumn("cohort_size", cohort_size).select(
        format_month(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_size",
        "active_customers",
        fraction(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
        "revenue_usd",
    )


def count_segment_transitions(sales: DataFrame, settings: RunSettings) -> DataFrame:
    """Segment customers separately for each year and count the year-over-year transitions."""
    yearly_revenue = materialize(
        filter_reportable_sales(sales, settings)
        .groupBy("customer_id", F.year("order_date").alias("year"))
        .agg(F.sum("extended_price_usd").alias("revenue"))
        .dropna()
    )
    thresholds = exact_quantiles(
        yearly_revenue, "revenue", THRESHOLD_PERCENTS, by=["year"]
    )
    segmented = join_group_summary(yearly_revenue, thresholds, ["year"]).withColumn(
        "segment", revenue_segment(F.col("revenue"))
    )
    # Emit each customer-year twice: as the target of one transition and the source of the next.
    stack_expr = (
        "stack(2, year, NULL, segment, revenue, year + 1, segment, NULL, -revenue)"
    )
    transitions = (
        segmented.selectExpr(
            "customer_id", f"{stack_expr} AS (to_year, was, became, change)"
        )
        .where(
            F.col("to_year").between(
                settings.report_start.year + 1, settings.report_end.year
            )
        )
        .groupBy("customer_id", "to_year")
        .agg(
            F.coalesce(F.max("was"), F.lit(INACTIVE)).alias("from_segment"),
            F.coalesce(F.max("became"), F.lit(INACTIVE)).alias("to_segment"),
            F.sum("change").alias("change"),
        )
    )
    return transitions.groupBy("to_year", "from_segment", "to_segment").agg(
        F.count("*").alias("customer_count"),
        F.sum("change").alias("revenue_change_usd"),
    )


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared emails or phone numbers.

    Emails are matched after trimming spaces and ASCII lowercasing, and phones on digits only.
    Placeholder values never match. The group id is the group's smallest ``customer_id``. Each
    account is linked to the smallest id sharing a contact instead of pairwise, so even a contact
    shared by millions of accounts produces only one edge per account.
    """
    email = F.translate(
        F.trim("contact_email"), string.ascii_uppercase, string.ascii_lowercase
    )
    digits = F.regexp_replace("phone", "[^0-9]+", "")
    valid_contacts = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits),
    )
    contacts = customers.select(
        "customer_id", F.explode(valid_contacts).alias("contact")
    ).dropna()
    min_ids = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_holder")
    )
    edges = join_group_summary(contacts, min_ids, ["contact"]).select(
        "customer_id", "first_holder"
    )

    components = connected_components(edges).toDF("customer_id", "group_id")
    duplicate_counts = components.groupBy("group_id").agg(F.count("*").alias("further"))
    customer_groups = customers.join(components, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id")
    )
    return join_group_summary(customer_groups, duplicate_counts, ["group_id"]).select(
        "customer_id", "group_id", (F.zeroifnull("further") + 1).alias("group_size")
    )


def summarize_sales_by_firm(sales: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate sales by firm, including firms with no sales.

    A firm is a group from :func:`find_duplicate_groups`. ``largest_account_share`` is the share of
    the firm's revenue that comes from its top account in the customer mart.
    """
    account_totals = sales.groupBy("customer_id").agg(
        F.sum("extended_price_usd").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    return (
        groups.join(account_totals, "customer_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("accounts"),
            F.count("orders").alias("buying_accounts"),
            F.zeroifnull(F.sum("orders")).alias("total_orders"),
            F.sum("revenue").alias("revenue_usd"),
            fraction(F.max("revenue"), F.sum("revenue")).alias("largest_account_share"),
        )
    )


def _aggregate_monthly_revenue(sales: DataFrame, settings: RunSettings) -> DataFrame:
    return (
        filter_reportable_sales(sales, settings)
        .groupBy("customer_id", month_number(F.col("order_date")).alias("month"))
        .agg(F.sum("extended_price_usd").alias("revenue_usd"))
    )

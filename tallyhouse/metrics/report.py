"""The sales report: three pages of visuals, each defined as a semantic model request."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.metrics.measures import MEASURES
from tallyhouse.metrics.model import GROUPING_LEVEL_COLUMN, SemanticModel
from tallyhouse.metrics.request import Request
from tallyhouse.star.schemas import star_schema

_REVENUE = ("total_revenue",)

OVERVIEW_CARDS = Request(
    ("total_revenue", "gross_profit", "total_orders", "gross_margin_pct")
)
PRODUCT_CARDS = Request(("total_units_sold", "avg_order_value"))
REVENUE_BY_MONTH = Request(_REVENUE, ("dim_date.year_month",))
REVENUE_BY_TERRITORY = Request(_REVENUE, ("dim_territory.territory_name",))
REVENUE_BY_SEGMENT = Request(_REVENUE, ("dim_customer.customer_segment",))
REVENUE_BY_CATEGORY = Request(_REVENUE, ("dim_product_category.category_name",))
REVENUE_BY_COUNTRY = Request(_REVENUE, ("dim_customer.country_name",))
TOP_PRODUCTS = Request(_REVENUE, ("dim_product.product_name",), top=15)
PRODUCT_DETAIL = Request(
    ("total_units_sold", "total_revenue", "gross_margin_pct"),
    ("dim_product.product_name", "dim_product_category.category_name"),
)
CUSTOMER_DETAIL = Request(
    ("total_revenue", "total_orders"),
    (
        "dim_customer.company_name",
        "dim_customer.customer_segment",
        "dim_customer.country_name",
    ),
)
YEAR_SLICER = Request(by=("dim_date.year",))

PAGES = {
    "overview": {
        "cards": OVERVIEW_CARDS,
        "month": REVENUE_BY_MONTH,
        "territory": REVENUE_BY_TERRITORY,
        "segment": REVENUE_BY_SEGMENT,
    },
    "products": {
        "cards": PRODUCT_CARDS,
        "category": REVENUE_BY_CATEGORY,
        "top_products": TOP_PRODUCTS,
        "detail": PRODUCT_DETAIL,
    },
    "customers": {
        "segment": REVENUE_BY_SEGMENT,
        "country": REVENUE_BY_COUNTRY,
        "detail": CUSTOMER_DETAIL,
    },
}


def query_page_visuals(
    model: SemanticModel, page: str, where: Mapping[str, object] | None = None
) -> dict[str, DataFrame]:
    """Return a DataFrame for each visual on a page, applying slicer and chart filters."""
    return {
        visual: model.answer(replace(request, where=where or {}))
        for visual, request in PAGES[page].items()
    }


def overview_by_year(model: SemanticModel) -> DataFrame:
    """Compute the overview page for every year slicer value in a single pass over the sales.

    Returns one row per year, visual and label. Years with no sales get cards with null values.
    """
    charts = {
        visual: request for visual, request in PAGES["overview"].items() if request.by
    }
    group_by = {"year": "dim_date.year"} | {
        visual: request.by[0] for visual, request in charts.items()
    }
    cube_df = model.answer(Request(OVERVIEW_CARDS.measures, group_by, subtotals=True))
    year_level = (1 << len(charts)) - 1

    def build_data_point(visual: str, label: Column, measure: str) -> Column:
        value = F.col(measure).cast("double").alias("measure_value")
        return F.struct(F.lit(visual).alias("visual"), label.alias("label"), value)

    cards = [
        build_data_point("card", F.lit(MEASURES[m].label), m)
        for m in OVERVIEW_CARDS.measures
    ]
    data_points = F.when(F.col(GROUPING_LEVEL_COLUMN) == year_level, F.array(*cards))
    for bit, (visual, request) in enumerate(reversed(charts.items())):
        point = build_data_point(visual, F.col(visual), request.measures[0])
        data_points = data_points.when(
            F.col(GROUPING_LEVEL_COLUMN) == year_level - (1 << bit), F.array(point)
        )

    years_df = model.answer(YEAR_SLICER).withColumn(
        GROUPING_LEVEL_COLUMN, F.lit(year_level)
    )
    cube_df = cube_df.where(F.col("year").isNotNull()).join(
        years_df, ["year", GROUPING_LEVEL_COLUMN], "full"
    )
    return cube_df.select("year", F.inline(data_points))


def sales_calendar(model: SemanticModel) -> DataFrame:
    """Return the full date dimension with the revenue and orders booked on each day."""
    dates_df = model.answer(
        Request(by=[f"dim_date.{name}" for name in star_schema("dim_date").names])
    )
    sales_df = model.answer(
        Request(("total_revenue", "total_orders"), ("dim_date.date_key",))
    )
    return dates_df.join(sales_df, "date_key", "left").fillna({"total_orders": 0})


def booked_vs_shipped(model: SemanticModel) -> DataFrame:
    """Compare booked and shipped revenue and orders by month.

    Sales are aggregated once by order month and ship month. Unshipped sales have a null ship month.
    """
    date_roles = {
        "booked": "order_date.year_month",
        "shipped": "shipped_date.year_month",
    }
    month_pairs_df = model.answer(
        Request(("total_revenue", "total_orders"), date_roles)
    )
    unpivoted_df = month_pairs_df.unpivot(
        ["total_revenue", "total_orders"], list(date_roles), "role", "year_month"
    )

    def sum_for_role(role: str, measure: str) -> Column:
        return F.sum(F.when(F.col("role") == role, F.col(measure)))

    return unpivoted_df.groupBy("year_month").agg(
        sum_for_role("booked", "total_revenue").alias("booked_revenue"),
        F.zeroifnull(sum_for_role("booked", "total_orders")).alias("booked_orders"),
        sum_for_role("shipped", "total_revenue").alias("shipped_revenue"),
        F.zeroifnull(sum_for_role("shipped", "total_orders")).alias("shipped_orders"),
    )

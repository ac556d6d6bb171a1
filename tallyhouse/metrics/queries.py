"""Entry points that run report requests directly against a directory of raw exports.

To query a stored star schema, pass the same requests to ``SemanticModel(StoredStar(silver))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.frames import present, union_all
from tallyhouse.metrics import report
from tallyhouse.metrics.binding import register_star_views
from tallyhouse.metrics.mart_model import ROW_COUNT, MartModel, MartRequest
from tallyhouse.metrics.measures import MEASURES
from tallyhouse.metrics.model import SemanticModel
from tallyhouse.metrics.request import Request
from tallyhouse.plans.gold import store_marts
from tallyhouse.plans.silver import store_star
from tallyhouse.plans.warehouse import Run, Warehouse
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.store import TableStore
from tallyhouse.star.derived import DerivedStar

_ALL_MEASURES = tuple(MEASURES)

_TOP_EXPORTS_REQUEST = Request(
    measures=("total_revenue", "total_orders", "gross_margin_pct"),
    by=(
        "dim_date.quarter_name",
        "dim_customer.country_name",
        "dim_product_category.category_name",
    ),
    where={"dim_date.year": (2023, 2024), "dim_customer.is_domestic": False},
    top=25,
    date_role="shipped_date",
)

_MART_SUMS = ("total_revenue_usd", "total_gross_profit_usd", "total_orders")
_MART_REQUESTS = [
    MartRequest(mart, (*_MART_SUMS, ROW_COUNT), [group_column], where, top)
    for mart, group_column, where, top in [
        ("gold_sales_by_customer", "customer_segment", {"is_domestic": True}, None),
        ("gold_sales_by_product", "product_name", {}, 15),
        ("gold_sales_by_territory", "territory_name", {}, None),
        ("gold_sales_by_month", "quarter_name", {"year": 2024}, None),
        (
            "gold_product_category_performance",
            "category_name",
            {"is_capital_equip": True},
            None,
        ),
        ("gold_international_vs_domestic", "segment", {}, None),
    ]
]


def metric_ad_hoc(
    spark: SparkSession, source_dir: str, request: Request = _TOP_EXPORTS_REQUEST
) -> DataFrame:
    """Run any request. Defaults to top export sales by shipping quarter, country and category."""
    return present(_build_semantic_model(spark, source_dir).answer(request))


def metric_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the seven named measures across all sales."""
    return metric_ad_hoc(spark, source_dir, Request(_ALL_MEASURES))


def metric_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by order month."""
    return metric_ad_hoc(spark, source_dir, report.REVENUE_BY_MONTH)


def metric_revenue_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by the territory in which the order was booked."""
    return metric_ad_hoc(spark, source_dir, report.REVENUE_BY_TERRITORY)


def metric_revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by customer segment."""
    return metric_ad_hoc(spark, source_dir, report.REVENUE_BY_SEGMENT)


def metric_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by product category."""
    return metric_ad_hoc(spark, source_dir, report.REVENUE_BY_CATEGORY)


def metric_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by customer country."""
    return metric_ad_hoc(spark, source_dir, report.REVENUE_BY_COUNTRY)


def metric_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 15 product names by revenue."""
    return metric_ad_hoc(spark, source_dir, report.TOP_PRODUCTS)


def metric_product_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units, revenue and margin by product name and category."""
    return metric_ad_hoc(spark, source_dir, report.PRODUCT_DETAIL)


def metric_customer_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and orders by company, segment and country."""
    return metric_ad_hoc(spark, source_dir, report.CUSTOMER_DETAIL)


def metric_distinct_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distinct company names, including companies with no sales."""
    return metric_ad_hoc(spark, source_dir, Request(by=("dim_customer.company_name",)))


def metric_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the seven named measures by sales employee and year."""
    group_by = ("dim_employee.employee_id", "dim_employee.full_name", "dim_date.year")
    return metric_ad_hoc(spark, source_dir, Request(_ALL_MEASURES, group_by))


def metric_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales in local currency and USD, by currency and year."""
    measures = ("extended_price_local", "total_revenue", "total_orders")
    group_by = (
        "dim_currency.currency_code",
        "dim_currency.currency_name",
        "dim_date.year",
    )
    return metric_ad_hoc(spark, source_dir, Request(measures, group_by))


def metric_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the seven named measures by year, territory and category, with all subtotals."""
    group_by = (
        "dim_date.year",
        "dim_territory.territory_name",
        "dim_product_category.category_name",
    )
    return metric_ad_hoc(
        spark, source_dir, Request(_ALL_MEASURES, group_by, subtotals=True)
    )


def report_cross_filter(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Return KPIs by territory for one year's capital equipment sales to Enterprise customers."""
    filters = {
        "dim_date.year": year,
        "dim_customer.customer_segment": "Enterprise",
        "dim_product_category.is_capital_equip": True,
    }
    request = Request(_ALL_MEASURES, ("dim_territory.territory_name",), filters)
    return metric_ad_hoc(spark, source_dir, request)


def metric_dimension_sums(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Return summed list prices, costs and weights by category, alongside sales for one year."""
    product_columns = ("list_price_usd", "standard_cost_usd", "weight_kg")
    measures = (
        *(f"dim_product.{name}" for name in product_columns),
        "total_revenue",
        "total_cost",
    )
    request = Request(
        measures, ("dim_product_category.category_name",), {"dim_date.year": year}
    )
    return metric_ad_hoc(spark, source_dir, request)


def report_overview_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the data for all overview page visuals, for each value of the year slicer."""
    return present(report.overview_by_year(_build_semantic_model(spark, source_dir)))


def metric_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and orders for every calendar day, including days with no sales."""
    return present(report.sales_calendar(_build_semantic_model(spark, source_dir)))


def metric_by_ship_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare booked and shipped revenue and orders by month."""
    return present(report.booked_vs_shipped(_build_semantic_model(spark, source_dir)))


def semantic_model_bind(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Write the star schema, register its views and report on its referential integrity."""
    silver = TableStore(spark, root)
    store_star(Exports(spark, source_dir), silver)
    return register_star_views(silver)


def gold_model_requests(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Write the marts and query each one for revenue, profit and orders."""
    warehouse, run = Warehouse(spark, root), Run()
    store_star(Exports(spark, source_dir), warehouse.silver, run)
    store_marts(warehouse.silver, warehouse.gold, run)
    model = MartModel(warehouse.gold)

    def query_mart(request: MartRequest) -> DataFrame:
        label_columns = F.lit(request.mart).alias("mart"), F.col(request.by[0]).alias(
            "label"
        )
        return model.answer(request).select(*label_columns, ROW_COUNT, *_MART_SUMS)

    return present(union_all(map(query_mart, _MART_REQUESTS)))


def _build_semantic_model(spark: SparkSession, source_dir: str) -> SemanticModel:
    return SemanticModel(DerivedStar(Exports(spark, source_dir)))

"""Test report requests against a reference aggregation of fully joined sales."""

from collections import defaultdict
from itertools import product

import pytest

from tallyhouse.functions.frames import present
from tallyhouse.metrics.binding import (
    BindingError,
    register_mart_views,
    register_star_views,
)
from tallyhouse.metrics.mart_model import MartModel, MartRequest
from tallyhouse.metrics.measures import MEASURES
from tallyhouse.metrics.model import SemanticModel
from tallyhouse.metrics.report import PAGES, query_page_visuals
from tallyhouse.metrics.request import Request
from tallyhouse.plans.silver import store_star
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.store import TableStore
from tallyhouse.star.derived import DerivedStar
from tallyhouse.star.schemas import STAR_TABLES, surrogate_key
from tallyhouse.star.stored import StoredStar
from tests.comparison import row_multiset, rows_by_key

ALL_MEASURES = tuple(MEASURES)

REQUESTS = {
    "orders by product": Request(
        ALL_MEASURES, ("dim_product.product_name", "dim_employee.full_name")
    ),
    "fact column": Request(
        ALL_MEASURES, ("fact_sales.order_status", "dim_customer.customer_segment")
    ),
    "both date roles": Request(
        ALL_MEASURES, {"ordered": "order_date.year", "sent": "shipped_date.year"}
    ),
    "shipped year": Request(
        ALL_MEASURES,
        ("dim_date.quarter",),
        {"dim_date.year": 2023},
        date_role="shipped_date",
    ),
    "null member": Request(
        ALL_MEASURES,
        where={
            "dim_date.year": [2024, None],
            "dim_product_category.is_capital_equip": None,
        },
    ),
    "nothing selected": Request(ALL_MEASURES, where={"dim_customer.city": "Nowhere"}),
    "subtotals": Request(
        ALL_MEASURES,
        (
            "dim_customer.is_active",
            "dim_product_category.category_name",
            "dim_date.quarter",
        ),
        {"dim_product.is_active": True},
        subtotals=True,
    ),
}


@pytest.fixture(scope="module")
def silver(spark, scrambled_dir):
    store = TableStore(spark)
    store_star(Exports(spark, scrambled_dir), store)
    return store


@pytest.fixture(scope="module")
def tables(silver):
    return {
        name: rows_by_key(silver.read(name), surrogate_key(name))
        for name in STAR_TABLES
    }


def compute_expected_groups(tables, request):
    def resolve_attribute(row, attribute):
        for relationship in attribute.route:
            row = row and tables[relationship.to_table].get(
                row[relationship.from_column]
            )
        return row and row[attribute.column]

    group_attributes = list(request.shown().values())
    groups = defaultdict(list, {} if group_attributes else {(): []})
    for sale in tables["fact_sales"].values():
        filters = request.selections().items()
        if all(
            resolve_attribute(sale, a) in (v if isinstance(v, list) else [v])
            for a, v in filters
        ):
            grouping_sets = product(
                [False, True] if request.subtotals else [False],
                repeat=len(group_attributes),
            )
            for grouping_id, total_flags in enumerate(grouping_sets):
                key = [
                    None if is_total else resolve_attribute(sale, a)
                    for a, is_total in zip(group_attributes, total_flags)
                ]
                groups[(grouping_id, *key) if request.subtotals else tuple(key)].append(
                    sale
                )
    return {key: compute_expected_measures(sales) for key, sales in groups.items()}


def compute_expected_measures(sales):
    def sum_column(column):
        values = [sale[column] for sale in sales if sale[column] is not None]
        return sum(values) if values else None

    def approx_ratio(a, b):
        return pytest.approx(float(a / b)) if b and a is not None else None

    revenue = sum_column("extended_price_usd")
    profit = sum_column("gross_profit_usd")
    order_count = len({sale.order_id for sale in sales})
    margin = approx_ratio(profit, revenue)
    avg_order_value = approx_ratio(revenue, order_count)
    cost = sum_column("standard_cost_usd")
    units = sum_column("quantity")
    return revenue, cost, profit, margin, order_count, units, avg_order_value


@pytest.mark.parametrize("name", REQUESTS)
def test_stored_and_derived_stars_match_reference_results(
    spark, scrambled_dir, silver, tables, name
):
    expected = compute_expected_groups(tables, REQUESTS[name])
    for star in (StoredStar(silver), DerivedStar(Exports(spark, scrambled_dir))):
        rows = SemanticModel(star).answer(REQUESTS[name]).collect()
        assert len(rows) == len(expected)
        assert {
            row[: -len(ALL_MEASURES)]: row[-len(ALL_MEASURES) :] for row in rows
        } == expected


@pytest.fixture(scope="module")
def model(warehouse):
    return SemanticModel(StoredStar(warehouse.silver))


def test_top_n_returns_no_extra_rows_for_ties(model):
    top_df = model.answer(
        Request(["total_revenue"], ["dim_customer.company_name"], top=2)
    )
    assert top_df.collect() == [(1, "Alpha", 1000), (2, "Beta", 500)]


def test_margin_measure_is_null_for_zero_revenue_unlike_mart(model):
    request = Request(
        ["total_revenue", "gross_margin_pct"], where={"dim_customer.customer_id": 7}
    )
    assert model.answer(request).collect() == [(0, None)]


def test_supports_predicate_filters_and_implicit_sum_measures(model):
    request = Request(
        ["extended_price_local"], where={"fact_sales.quantity": lambda q: q < 0}
    )
    assert model.answer(request).collect() == [(-23,)]


def test_request_without_measures_includes_members_without_sales(model):
    request = Request(
        by=["dim_product.product_name"], where={"dim_product.category_id": 8}
    )
    assert sorted(model.answer(request).collect()) == [("Never sold",), ("Oil",)]


def test_members_can_be_filtered_by_related_dimension(model):
    capital_equipment_filter = {"dim_product_category.is_capital_equip": True}
    request = Request(by=["dim_product.product_name"], where=capital_equipment_filter)
    assert model.answer(request).collect() == [("Lathe",)]


def test_dimension_sum_counts_each_member_once_and_ignores_sales_filters(model):
    measures = ["list_price_usd", "dim_product.standard_cost_usd", "total_revenue"]
    request = Request(
        measures, ["dim_product_category.category_name"], {"dim_date.year": 2023}
    )
    assert set(row_multiset(present(model.answer(request)))) == {
        ("Machines", 200.0, 84.99, 500.0),
        ("Supplies", 5.0, 7.0, None),
        (None, None, None, 100.0),
    }


def test_dimension_sum_repeats_across_unrelated_attributes(model):
    group_by = ["dim_employee.employee_id", "dim_date.year"]
    filters = {"dim_date.year": [2022, 2024]}
    result_df = model.answer(
        Request(["tenure_years", "total_orders"], group_by, filters, subtotals=True)
    )
    assert set(row_multiset(result_df)) == {
        (0, 1, 2022, 5.0, 4),
        (0, 1, 2024, 5.0, 1),
        (0, 2, 2024, None, 1),
        (1, 1, None, 5.0, 5),
        (1, 2, None, None, 1),
        (2, None, 2022, 4.5, 4),
        (2, None, 2024, 4.5, 2),
        (3, None, None, 4.5, 6),
    }


def test_mart_query_reads_only_its_own_files(warehouse):
    model = MartModel(warehouse.gold)
    mart = "gold_sales_by_customer"
    measures = ["total_revenue_usd", "total_orders", "mart_rows"]
    classified_filter = {"is_domestic": [True, False]}
    result_df = model.answer(
        MartRequest(mart, measures, ["country_code"], classified_filter, top=2)
    )
    assert result_df.collect() == [(1, "XH", 1000, 5, 2), (2, "XA", 500, 1, 1)]
    assert all(mart in file for file in result_df.inputFiles())
    for invalid_args in (
        [mart, ["company_name"]],
        [mart, [], ["year"]],
        ["fact_sales", measures],
    ):
        with pytest.raises(ValueError):
            model.answer(MartRequest(*invalid_args))


@pytest.mark.parametrize("page", PAGES)
def test_slicer_filters_every_visual_on_page(model, page):
    for visual_df in query_page_visuals(model, page, {"dim_date.year": 2023}).values():
        if "total_revenue" in visual_df.columns:
            assert sum(row.total_revenue for row in visual_df.collect()) == 600


@pytest.mark.parametrize(
    "arguments",
    [
        {},
        {"measures": ["profit"]},
        {"measures": ["order_status"]},
        {"measures": ["date_key"]},
        {"measures": ["line_id"]},
        {"measures": ["dim_product.lead_time_days"]},
        {"measures": ["standard_cost_usd", "dim_product.standard_cost_usd"]},
        {"by": ["dim_date.decade"]},
        {"by": ["dim_date.year"], "top": 3},
        {"by": ["dim_date.year", "dim_customer.city"]},
        {"measures": ALL_MEASURES, "by": ["order_date.year", "shipped_date.year"]},
        {"measures": ALL_MEASURES, "date_role": "required_date"},
    ],
)
def test_rejects_invalid_request(model, arguments):
    with pytest.raises(ValueError):
        model.answer(Request(**arguments))


def test_registered_views_can_be_queried_by_name(spark, warehouse):
    key_matches = rows_by_key(register_star_views(warehouse.silver), "from_column")
    register_mart_views(warehouse.gold)
    assert key_matches["customer_key"][-3:] == (12, 1, 1)
    totals_sql = """SELECT (SELECT sum(extended_price_usd) FROM fact_sales),
                       (SELECT sum(total_revenue_usd) FROM gold_sales_by_month)"""
    assert spark.sql(totals_sql).collect() == [(2107, 2107)]


@pytest.mark.parametrize(
    "spoil, complaint",
    [
        (lambda df: df.union(df), "not unique in dim_territory"),
        (lambda df: df.withColumn("territory_id", df.territory_name), "lacks"),
    ],
)
def test_view_registration_rejects_duplicate_keys_and_schema_mismatch(
    spark, warehouse, spoil, complaint
):
    class CorruptedStore(TableStore):
        def read(self, name):
            return (
                spoil(super().read(name))
                if name == "dim_territory"
                else super().read(name)
            )

    with pytest.raises(BindingError, match=complaint):
        register_star_views(CorruptedStore(spark, warehouse.silver.root))

"""Query plan scalability: no large broadcasts, cross joins or single-task bottlenecks."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.datasets import discover_datasets
from tallyhouse.incremental.versions import get_applicable_updates
from tallyhouse.marts.sales_marts import SalesMarts
from tallyhouse.marts.totals import SalesTotals
from tallyhouse.metrics.model import SemanticModel
from tallyhouse.metrics.request import Request
from tallyhouse.session import configure_session
from tallyhouse.settings import RunSettings
from tallyhouse.sources.exports import Exports
from tallyhouse.star.derived import DerivedStar
from tallyhouse.star.pricing import sales_lines
from tallyhouse.star.stored import StoredStar
from tests.exports import make_rows

LINE_COUNT = 30_000


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def max_partition_size(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert len(partition_ids) == LINE_COUNT
    return max(Counter(partition_ids).values())


@pytest.mark.parametrize(
    "name",
    [
        "denormalized_base",
        "metric_subtotals",
        "daily_order_backlog",
        "fx_carry_forward",
    ],
)
def test_plan_has_no_python_udfs_or_keyless_joins(spark, firm_dir, plan, name):
    plan_text = plan(discover_datasets()[name](spark, firm_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)


def test_report_scans_only_required_tables_and_columns(spark, firm_dir, plan):
    plan_text = plan(discover_datasets()["metric_revenue_by_month"](spark, firm_dir))
    assert set(re.findall(r"(raw_\w+)\.parquet", plan_text)) == {
        "raw_sales_order_lines",
        "raw_sales_orders",
        "raw_exchange_rates",
    }
    assert (
        "ReadSchema: struct<order_id:bigint,extended_price:decimal(18,2)>" in plan_text
    )


def test_year_filter_prunes_fact_partitions(warehouse, plan):
    request = Request(["total_revenue"], where={"dim_date.year": 2023})
    plan_text = plan(SemanticModel(StoredStar(warehouse.silver)).answer(request))
    assert re.search(r"PartitionFilters: .*year#\d+L = 2023", plan_text)


@pytest.mark.parametrize(
    "name, day, first_year",
    [
        ("report_cross_filter", "order_date", 2024),
        ("price_volume_bridge", "order_date", 2023),
        ("metric_ad_hoc", "shipped_date", 2023),
    ],
)
def test_year_filter_is_pushed_down_as_date_range(
    spark, firm_dir, plan, name, day, first_year
):
    bounds = rf"GreaterThanOrEqual\({day},{first_year}-01-01\), LessThanOrEqual\({day},2024-12-31\)"
    assert re.search(
        f"PushedFilters: .*{bounds}", plan(discover_datasets()[name](spark, firm_dir))
    )


def has_semi_join_before_shuffle(df, column):
    """Check if the first join or exchange above the scan of ``column`` is a broadcast semi-join."""
    nodes = df._jdf.queryExecution().executedPlan().toString().splitlines()
    (scan,) = (
        i
        for i, node in enumerate(nodes)
        if re.search(rf"FileScan \S+ \S*{column}#", node)
    )
    ancestor = next(
        node for node in reversed(nodes[:scan]) if re.search("Join|Exchange", node)
    )
    return bool(re.search("BroadcastHashJoin .*LeftSemi", ancestor))


def test_category_filter_applies_to_lines_before_shuffle(cluster_like, firm_dir):
    request = Request(
        ["quantity"], where={"dim_product_category.is_capital_equip": True}
    )
    result_df = SemanticModel(DerivedStar(Exports(cluster_like, firm_dir))).answer(
        request
    )
    assert has_semi_join_before_shuffle(result_df, "quantity")
    assert result_df.collect() == [(9,)]


def test_small_update_batch_does_not_shuffle_target_table(cluster_like, firm_dir, plan):
    orders = Exports(cluster_like, firm_dir).read("raw_sales_orders")
    target_df = orders.selectExpr(
        "order_id", "created_at", "bigint(NULL) AS update_id", "status"
    )
    updates_df = cluster_like.range(5, 6).selectExpr(
        "id AS order_id", "TIMESTAMP_NTZ '2025-01-01' AS created_at", "1L AS update_id"
    )
    applicable_df = get_applicable_updates(updates_df, target_df, "order_id")
    assert has_semi_join_before_shuffle(applicable_df, "status")
    assert "GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,5)" in plan(
        applicable_df
    )


def test_category_mart_plan_has_no_expand_node(warehouse, plan):
    mart = SalesMarts(StoredStar(warehouse.silver)).table(
        "gold_product_category_performance"
    )
    assert "Expand" not in plan(mart)


def test_shared_order_totals_avoid_rescanning_fact_table(warehouse):
    totals = SalesTotals(StoredStar(warehouse.silver), RunSettings())
    totals.share_order_totals()
    for totals_df in (totals.months(), totals.accounts()):
        assert not any("fact_sales" in file for file in totals_df.inputFiles())


@pytest.mark.parametrize("limit, is_broadcast", [(4, True), (3, False)])
def test_products_are_broadcast_only_within_row_limit(
    cluster_like, firm_dir, plan, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_ROWS", limit)
    fact_df = DerivedStar(Exports(cluster_like, firm_dir)).table(
        "fact_sales", "product_key"
    )
    assert ("Broadcast" in plan(fact_df)) == is_broadcast


@pytest.fixture(scope="module", params=["one order", "copies of one line"])
def hot_dir(request, make_exports):
    """Create skewed exports where a third of the lines share one order or duplicate one line."""

    def make_line(n):
        line_id = 0 if n % 3 == 0 and request.param == "copies of one line" else n
        return (
            line_id,
            0 if n % 3 == 0 else n // 2,
            1,
            line_id % 7,
            line_id * 7919 % 100_003,
        )

    return make_exports(
        raw_sales_orders=make_rows(
            "order_id customer_id", *((n, 1) for n in range(LINE_COUNT))
        ),
        raw_sales_order_lines=make_rows(
            "line_id order_id line_number product_id extended_price",
            *map(make_line, range(LINE_COUNT)),
        ),
    )


def test_surrogate_key_assignment_stays_balanced_under_skew(
    cluster_like, hot_dir, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.sort_ranges.MAX_RANGE_ROWS", 2_000)
    fact_df = DerivedStar(Exports(cluster_like, hot_dir)).table("fact_sales")
    assert max_partition_size(fact_df) < LINE_COUNT / 8
    assert sorted(fact_df.toArrow()["sales_key"].to_pylist()) == list(
        range(1, LINE_COUNT + 1)
    )


@pytest.mark.parametrize("hot_dir", ["one order"], indirect=True)
def test_line_pricing_stays_balanced_under_skew(cluster_like, hot_dir):
    class RepartitionedExports(Exports):
        def read(self, name):
            return super().read(name).repartition(12)

    assert (
        max_partition_size(sales_lines(RepartitionedExports(cluster_like, hot_dir)))
        < LINE_COUNT / 8
    )


def test_configure_session_preserves_user_config(cluster_like):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    cluster_like.conf.set(config_key, "false")
    assert configure_session(cluster_like).conf.get(config_key) == "false"
    assert configure_session(cluster_like.newSession()).conf.get(config_key) == "true"

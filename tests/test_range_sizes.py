"""Sort range sizing: wider rows result in fewer rows per partition."""

from pyspark.sql import functions as F

from tallyhouse.marts.queries import denormalized_base
from tallyhouse.operators import sort_ranges
from tallyhouse.operators.sort_ranges import SortRanges
from tallyhouse.sources.exports import Exports
from tallyhouse.star.derived import DerivedStar
from tests.exports import make_rows

LINE_COUNT = 4_000
SALES = {
    "raw_sales_orders": make_rows("order_id", *((n,) for n in range(LINE_COUNT // 2))),
    "raw_sales_order_lines": make_rows(
        "line_id order_id", *((n, n // 2) for n in range(LINE_COUNT))
    ),
}


def max_partition_size(sales_df):
    arrow_table = sales_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert sorted(arrow_table["sales_key"].to_pylist()) == list(
        range(1, LINE_COUNT + 1)
    )
    return max(arrow_table["task"].value_counts().field("counts").to_pylist())


def test_wide_rows_use_more_sort_ranges_than_narrow_rows(spark):
    narrow_df = spark.range(500_000 * spark.sparkContext.defaultParallelism)
    wide_df = narrow_df.withColumns({f"copy_{n}": F.col("id") for n in range(40)})
    assert (
        SortRanges(wide_df, [F.col("id")]).count
        > 2 * SortRanges(narrow_df, [F.col("id")]).count
    )


def test_fact_range_size_accounts_for_column_count(
    cluster_like, make_exports, monkeypatch
):
    monkeypatch.setattr(sort_ranges, "MAX_RANGE_VALUES", 25 * 800)
    fact_df = DerivedStar(Exports(cluster_like, make_exports(**SALES))).table(
        "fact_sales"
    )
    assert max_partition_size(fact_df) < 900


def test_denormalized_range_size_accounts_for_dim_columns(
    cluster_like, make_exports, monkeypatch
):
    monkeypatch.setattr(sort_ranges, "MAX_RANGE_VALUES", 25 * 800)
    assert (
        max_partition_size(denormalized_base(cluster_like, make_exports(**SALES))) < 700
    )

"""Test row numbers, ranks, quantiles and ranged windows against single-task reference results."""

import math
import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import (
    exact_quantiles,
    add_row_number,
    rank_descending,
)
from tallyhouse.operators.ranged_window import RangedWindow
from tallyhouse.operators.sort_ranges import SortRanges
from tallyhouse.sources.scratch import materialize
from tests.comparison import row_multiset, rows_by_key

pytestmark = pytest.mark.usefixtures("small_ranges")

ROW_COUNT = 600


@pytest.fixture(scope="module")
def frame(spark):
    """Return skewed data: about a third of the rows share a ``team``, and a third a ``hot`` value."""
    rng = random.Random(7)
    rows = [
        (
            row_id,
            rng.choice([0, rng.randrange(40), rng.choice([None, *range(5)])]),
            rng.choice(
                [None, *(Decimal(rng.randint(-50, 200)) / 4 for _ in range(30))]
            ),
            rng.choice([5, None, rng.randrange(100)]),
            rng.choice(["", "a", "A", 'quote "', "é", "z\n", "😀", "\uffff"])
            + str(row_id % 50),
            datetime(2024, 1, 1) + timedelta(microseconds=row_id * 7919 % 1000),
        )
        for row_id in range(ROW_COUNT)
    ]
    schema = "id long, team int, amount decimal(18,2), hot int, text string, at timestamp_ntz"
    return materialize(spark.createDataFrame(rows, schema))


def max_partition_size(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("order", [["amount", "id"], ["text", "id"], ["hot", "at"]])
def test_row_numbers_follow_global_sort_order(frame, order):
    expected_df = frame.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    assert row_multiset(add_row_number(frame, order, "n")) == row_multiset(expected_df)


def test_row_numbering_spreads_skewed_sort_key_across_partitions(frame):
    numbered_df = add_row_number(frame.select("hot"), ["hot"], "n")
    expected_df = frame.select("hot", F.row_number().over(Window.orderBy("hot")))
    assert row_multiset(numbered_df) == row_multiset(expected_df)
    assert max_partition_size(numbered_df) < ROW_COUNT / 6


def test_row_numbers_are_independent_of_input_partitioning(frame):
    window = RangedWindow(frame, ["id"])
    assert row_multiset(window.row_number(frame.repartition(5), "n")) == row_multiset(
        window.row_number(frame, "n")
    )


def test_tied_row_numbers_are_stable_after_shuffle_output_loss(spark, frame):
    numbered_df = add_row_number(frame, ["hot"], "n")
    first_result = row_multiset(numbered_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert row_multiset(numbered_df) == first_result


@pytest.mark.parametrize("value", ["amount", "hot"])
def test_ranks_leave_gaps_and_put_nulls_last(frame, value):
    expected_df = frame.withColumn(
        "r", F.rank().over(Window.orderBy(F.desc_nulls_last(value)))
    )
    assert row_multiset(rank_descending(frame, value, "r")) == row_multiset(expected_df)


def test_window_functions_span_range_boundaries_in_skewed_group(frame):
    ranged_window = RangedWindow(frame, ["at"], ["team"])
    native_window = Window.partitionBy("team").orderBy("at")
    assert ranged_window.ranges.count > 8
    cases = [
        (ranged_window.row_number(frame, "x"), [F.row_number().over(native_window)]),
        (ranged_window.lag(frame, "id", "x"), [F.lag("id").over(native_window)]),
        (ranged_window.lead(frame, "id", "x"), [F.lead("id").over(native_window)]),
        (
            ranged_window.running_sums(frame, {"x": F.col("id")}),
            [
                F.sum("id").over(native_window),
                F.sum("id").over(Window.partitionBy("team")),
            ],
        ),
    ]
    for result_df, expected_columns in cases:
        assert row_multiset(result_df) == row_multiset(
            frame.select("*", *expected_columns)
        )
        assert max_partition_size(result_df) < ROW_COUNT / 6


def test_quantiles_use_nearest_rank_method(frame):
    percentiles = {"p1": 1, "p50": 50, "p60": 60, "p100": 100}
    quantiles_by_team = rows_by_key(
        exact_quantiles(frame, "amount", percentiles, by=["team"]), "team"
    )
    rows = [row for row in frame.collect() if row.amount is not None]
    assert quantiles_by_team.keys() == {row.team for row in rows}
    for team, result in quantiles_by_team.items():
        values = sorted(row.amount for row in rows if row.team == team)
        expected = [
            values[math.ceil(len(values) * p / 100) - 1] for p in percentiles.values()
        ]
        assert list(result) == [team, len(values), *expected]


def test_quantile_weights_are_equivalent_to_repeated_rows(frame):
    percentiles = {"low": 0, "median": 50, "p90": 90}
    weighted_df = exact_quantiles(
        frame.groupBy("hot").count(), "hot", percentiles, weight="count"
    )
    assert weighted_df.collect() == exact_quantiles(frame, "hot", percentiles).collect()


def test_each_range_boundary_appears_once_in_query_plan(spark, capsys):
    labels_df = spark.range(5000).selectExpr("concat('label-', id) AS label")
    ranges = SortRanges(labels_df, [F.col("label")])
    ranges.assign(labels_df).explain()
    assert (
        len(re.findall(r"label-\d", capsys.readouterr().out)) == ranges.count - 1 == 99
    )


def test_handles_empty_dataframe(frame):
    empty_df = frame.limit(0)
    assert add_row_number(empty_df, ["id"], "n").isEmpty()
    assert rank_descending(empty_df, "amount", "r").isEmpty()
    assert exact_quantiles(empty_df, "amount", {"median": 50}).collect() == [(0, None)]

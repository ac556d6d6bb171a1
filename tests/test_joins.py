"""Test the join operators against brute-force results and under key skew."""

import random
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import functions as F

from tallyhouse.operators.joins import KeyRange, join_as_of, join_group_summary
from tallyhouse.operators.key_matching import ForeignKeyCheck, count_key_matches
from tests.comparison import row_multiset, rows_by_key


def test_group_summary_join_matches_null_keys(spark):
    df = spark.createDataFrame([(1,), (None,), (None,), (3,)], "k int")
    summary_df = spark.createDataFrame(
        [(1, "one"), (None, "null")], "k int, name string"
    )
    assert row_multiset(join_group_summary(df, summary_df, ["k"])) == {
        (1, "one"): 1,
        (None, "null"): 2,
        (3, None): 1,
    }


def test_group_summary_join_spreads_skewed_key_across_partitions(cluster_like):
    df = cluster_like.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS k", "xxhash64(id) AS payload"
    )
    joined_df = join_group_summary(df, df.groupBy("k").count(), ["k"])
    partition_ids = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pylist()
    )
    assert len(partition_ids) == 60_000
    assert max(Counter(partition_ids).values()) < 6_000


def test_as_of_join_selects_latest_version_on_or_before_date(spark):
    rng = random.Random(3)
    days = [None, *(date(2024, 1, 1) + timedelta(days=n) for n in range(30))]
    keys = [None, "a", "a", "a", "b", "c"]
    rows = [(n, rng.choice([*keys, "unknown"]), rng.choice(days)) for n in range(300)]
    version_keys = {(rng.choice(keys), rng.choice(days)) for _ in range(25)}
    versions = [(key, day, rng.choice([None, 1, 2, 3])) for key, day in version_keys]

    def get_version_as_of(key, day):
        candidates = [
            v[1:]
            for v in versions
            if key and day and v[0] == key and v[1] and v[1] <= day
        ]
        return max(candidates, default=(None, None))

    joined_df = join_as_of(
        spark.createDataFrame(rows, "id int, k string, day date"),
        spark.createDataFrame(versions, "k string, since date, value int"),
        key="k",
        day="day",
        valid_from="since",
    )
    assert row_multiset(joined_df) == Counter(
        (*row, *get_version_as_of(*row[1:])) for row in rows
    )


def test_key_range_retains_all_possible_matches(spark):
    df = spark.range(10)
    key_range = KeyRange.of(df.where("id IN (3, 5)"), "id")
    empty_range = KeyRange.of(df.limit(0), "id")
    assert row_multiset(key_range.filter(df)) == row_multiset(spark.range(3, 6))
    assert (
        key_range.overlaps(5, 9)
        and key_range.overlaps(0, 3)
        and not key_range.overlaps(6, 9)
    )
    assert empty_range.filter(df).isEmpty()
    assert not empty_range.overlaps(0, 9) and not key_range.overlaps(None, None)


def test_key_matching_reports_all_referential_integrity_counts(spark):
    def make_keys_df(key_type, *values):
        return spark.createDataFrame([(value,) for value in values], f"k {key_type}")

    checks = [
        ForeignKeyCheck(
            make_keys_df("long", 1, 1, 9, 9, 8, None),
            make_keys_df("long", 1, 2, 2),
            {"name": "ids"},
        ),
        ForeignKeyCheck(
            make_keys_df("string", "a", "A", "1"),
            make_keys_df("string", "a"),
            {"name": "codes"},
        ),
        ForeignKeyCheck(make_keys_df("long"), make_keys_df("long"), {"name": "empty"}),
    ]
    results = rows_by_key(count_key_matches(checks, "name string"), "name")
    assert results["ids"].asDict() == {
        "name": "ids",
        "row_count": 6,
        "null_rows": 1,
        "matched_rows": 2,
        "orphan_rows": 3,
        "orphan_values": 2,
        "unused_members": 2,
        "repeated_members": 1,
    }
    assert results["codes"][1:] == (3, 0, 1, 2, 2, 0, 0)
    assert results["empty"][1:] == (0,) * 7

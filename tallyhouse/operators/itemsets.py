"""Exact frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no limit on itemset size, so a few large baskets with many items in common
make its output exponential. This module grows itemsets one item at a time, as in Apriori (Agrawal
and Srikant, 1994), and stops at the requested size. Three optimizations avoid quadratic cost on
large baskets:

* Only frequent itemsets are extended, and only by an item that also forms a frequent itemset with
  their prefix.
* An itemset with support n occurs in a basket that is not among the n - 1 largest baskets of any
  of its items. Candidates are generated only in such baskets and just looked up in the largest
  ones. A large basket therefore generates candidates only from items that also occur in n - 1
  larger baskets, regardless of how many large baskets there are.
* Candidate generation within a basket is split into blocks that run in different tasks.

Items are ordered by ``bar``, the size and ID of their n-th largest basket. If the first item of an
itemset can generate candidates in a basket, so can all later items, so an itemset is looked up in
at most n - 1 baskets. Common items have a high ``bar`` and are extended least. In intermediate
results, ``item_1``, ``item_2``, ... hold the items in that order, and ``count_1``, ``count_2``, ...
hold each item's support count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.frames import union_all
from tallyhouse.operators.joins import join_group_summary
from tallyhouse.sources.scratch import materialize

BLOCK_ITEMS = 64


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets and the total number of baskets they were mined from.

    ``sets`` has the columns ``items`` (sorted ascending), ``baskets`` (the itemset's support count)
    and ``item_baskets`` (the support count of each item, in no particular order).
    """

    sets: DataFrame
    basket_count: int


def frequent_itemsets(
    purchases: DataFrame, min_baskets: int, max_size: int
) -> Itemsets:
    """Find all itemsets of 2 to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    ``purchases`` has two columns, a basket and an item. Duplicates and nulls are ignored.
    """
    if max_size < 2:
        raise ValueError(f"max_size must be at least 2, got {max_size}")
    members = materialize(purchases.toDF("basket", "item_1").dropna().distinct())
    basket_sizes = materialize(
        members.groupBy("basket").agg(F.count("*").alias("size"))
    )
    occurrences = materialize(_frequent_singletons(members, basket_sizes, min_baskets))
    itemset_dfs = []
    for size in range(2, max_size + 1):
        item_cols = _numbered("item", size)
        generated = materialize(
            _generate_candidates(occurrences.where("proposes"), size)
        )
        looked_up = _find_candidate_occurrences(
            generated, occurrences.where("NOT proposes"), members, size
        )
        candidates = generated.unionByName(materialize(looked_up))
        by_itemset = candidates.groupBy(*item_cols, *_numbered("count", size))
        support_counts = by_itemset.agg(F.count("*").alias("baskets"))
        frequent = materialize(support_counts.where(F.col("baskets") >= min_baskets))
        itemset_dfs.append(_to_array_columns(frequent, size))
        if size < max_size:
            occurrences = materialize(candidates.join(frequent, item_cols, "left_semi"))
    return Itemsets(union_all(itemset_dfs), basket_sizes.count())


def _frequent_singletons(
    members: DataFrame, basket_sizes: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the occurrences of frequent items as 1-itemsets."""
    with_sizes = members.join(basket_sizes, "basket").withColumn(
        "standing", F.struct("size", "basket")
    )
    # Each task shuffles only its local top-n baskets per item, so no item becomes a hot key.
    size_rank = F.row_number().over(
        Window.partitionBy("item_1").orderBy(F.desc("standing"))
    )
    thresholds = with_sizes.withColumn("place", size_rank).where(
        F.col("place") == min_baskets
    )
    counts = members.groupBy("item_1").agg(F.count("*").alias("count_1"))
    items = materialize(
        thresholds.selectExpr("item_1", "standing AS bar").join(counts, "item_1")
    )
    return with_sizes.join(items, "item_1").selectExpr(
        "basket",
        f"int(ceil(size / {BLOCK_ITEMS})) AS blocks",
        "standing <= bar AS proposes",
        *items.columns,
    )


def _generate_candidates(occurrences: DataFrame, size: int) -> DataFrame:
    """Extend each itemset by the last item of each later one with the same basket and prefix."""
    *prefix_cols, last_col = _numbered("item", size - 1)
    itemsets = occurrences.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    extensions = occurrences.selectExpr(
        "basket",
        *prefix_cols,
        f"pmod(hash({last_col}), blocks) AS block",
        f"{last_col} AS item_{size}",
        f"count_{size - 1} AS count_{size}",
        "bar",
    )
    return (
        itemsets.withColumnRenamed("bar", "last_bar")
        .join(extensions, ["basket", *prefix_cols, "block"])
        .where(F.struct("bar", f"item_{size}") > F.struct("last_bar", last_col))
        .drop("block", "last_bar")
    )


def _find_candidate_occurrences(
    candidates: DataFrame, skipped: DataFrame, members: DataFrame, size: int
) -> DataFrame:
    """Look up candidates in the baskets where their prefix was ``skipped`` during generation."""
    itemsets = candidates.drop("basket", "blocks", "proposes").distinct()
    prefix_cols = _numbered("item", size - 1)
    prefix_baskets = skipped.select("basket", "blocks", "proposes", *prefix_cols)
    join_keys = ["basket", f"item_{size}"]
    return join_group_summary(
        itemsets.join(prefix_baskets, prefix_cols),
        members.toDF(*join_keys),
        join_keys,
        "left_semi",
    )


def _to_array_columns(itemsets: DataFrame, size: int) -> DataFrame:
    return itemsets.select(
        F.sort_array(F.array(*_numbered("item", size))).alias("items"),
        "baskets",
        F.array(*_numbered("count", size)).alias("item_baskets"),
    )


def _numbered(name: str, size: int) -> list[str]:
    return [f"{name}_{i}" for i in range(1, size + 1)]

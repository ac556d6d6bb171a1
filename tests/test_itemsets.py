"""Test frequent itemset mining against brute-force subset counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.operators import itemsets
from tallyhouse.operators.itemsets import frequent_itemsets


def brute_force_itemsets(baskets, min_baskets, max_size):
    support_counts = Counter(
        subset
        for basket in baskets
        for size in range(2, max_size + 1)
        for subset in combinations(sorted(set(basket) - {None}), size)
    )
    return {
        subset: count
        for subset, count in support_counts.items()
        if count >= min_baskets
    }


def mine_itemsets(spark, baskets, min_baskets, max_size):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = frequent_itemsets(
        spark.createDataFrame(rows, "b long, i long"), min_baskets, max_size
    )
    support_counts = [
        (tuple(row["items"]), row["baskets"]) for row in result.sets.collect()
    ]
    assert len(support_counts) == len(dict(support_counts))
    return dict(support_counts), result.basket_count


@pytest.mark.parametrize("large_basket", [3, 7, 64])
def test_support_counts_are_exact_for_any_large_basket_threshold(
    spark, monkeypatch, large_basket
):
    monkeypatch.setattr(itemsets, "BLOCK_ITEMS", large_basket)
    rng = random.Random(large_basket)
    items = [None, 0, 0, 0, 0, 1, 1, *range(20)]
    baskets = [
        rng.choices(items, k=rng.choice([1, 2, 3, 5, 8, 14])) for _ in range(200)
    ]
    support_counts, basket_count = mine_itemsets(
        spark, baskets, min_baskets=4, max_size=4
    )
    assert support_counts == brute_force_itemsets(baskets, min_baskets=4, max_size=4)
    assert {len(subset) for subset in support_counts} == {2, 3, 4}
    assert basket_count == sum(set(basket) != {None} for basket in baskets)


def test_basket_with_all_items_is_counted_without_enumerating_subsets(spark):
    pair_baskets = [[n, n + 1] for n in range(0, 20_000, 2)] * 2
    support_counts, _ = mine_itemsets(
        spark, [*pair_baskets, list(range(20_000))], min_baskets=3, max_size=3
    )
    assert support_counts == {(n, n + 1): 3 for n in range(0, 20_000, 2)}


@pytest.mark.parametrize("large_baskets", [63, 64, 126])
def test_candidate_pairs_are_pruned_for_any_number_of_large_baskets(
    spark, large_baskets
):
    small_baskets_df = spark.range(200_000).selectExpr(
        "id div 2 AS basket", "id % 20000 AS item_1"
    )
    large_baskets_df = spark.range(1000 * large_baskets).selectExpr(
        "-1 - id div 1000 AS basket", "pmod(xxhash64(id), 20000) AS item_1"
    )
    basket_items_df = small_baskets_df.union(large_baskets_df).distinct()
    basket_sizes_df = basket_items_df.groupBy("basket").count().toDF("basket", "size")
    occurrences_df = itemsets._frequent_singletons(
        basket_items_df, basket_sizes_df, min_baskets=10
    )
    candidate_count = (
        itemsets._generate_candidates(occurrences_df.where("proposes"), 2)
        .where("basket < 0")
        .count()
    )
    total_pairs = large_baskets * 1000 * 999 / 2
    assert candidate_count < (0.0001 if large_baskets < 100 else 0.005) * total_pairs


def test_rejects_max_size_below_two(spark):
    with pytest.raises(ValueError, match="max_size"):
        mine_itemsets(spark, [[1]], min_baskets=1, max_size=1)

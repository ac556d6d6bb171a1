"""Recommend products that each customer has not purchased yet.

Customers are clustered into communities (the ``circle`` column) by label propagation: each product
takes the dominant community of its buyers, and each customer takes the weighted majority community
of their purchases. A product's score for a customer is its purchase rate in that community, or
across all customers if that is higher. Every purchase contributes, and the cost is linear in the
number of purchases: no product-product or customer-customer pairs are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_group_summary
from tallyhouse.operators.ranged_window import RangedWindow
from tallyhouse.sources.scratch import materialize

PROPAGATION_PASSES = 3

# Smoothing term added to every community's size to down-weight very small communities.
_PRIOR_MEMBERS = 5


def recommend(history: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each customer's ``top_k`` highest-scoring unpurchased products from ``history``.

    ``history`` must have non-null ``customer_id``, ``order_id`` and ``product_id`` columns. A
    customer gets fewer recommendations only if no more products are available.
    """
    purchases = materialize(
        history.groupBy("customer_id", "product_id").agg(
            F.count_distinct("order_id").alias("orders")
        )
    )
    communities = _detect_communities(_apply_tfidf_weights(purchases))
    memberships = communities.unionByName(
        communities.drop("circle"), allowMissingColumns=True
    )
    window = RangedWindow(purchases, ["product_id"], ["customer_id"])
    member_purchases = materialize(window.row_number(purchases, "number")).join(
        memberships, "customer_id"
    )

    # For a customer with n purchases, the best unpurchased products are in the community's top
    # n + top_k. Each purchase therefore looks up one rank, and the first looks up top_k more.
    is_first = F.col("number") == 1
    ranks = F.sequence(
        F.when(is_first, 1).otherwise(F.col("number") + top_k), F.col("number") + top_k
    )
    candidates = member_purchases.select(
        "customer_id", "circle", F.explode(ranks).alias("place")
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        join_group_summary(
            candidates,
            _rank_community_products(member_purchases, memberships),
            ["circle", "place"],
            "inner",
        )
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .select(
            "customer_id",
            F.row_number().over(score_window).alias("position"),
            "product_id",
        )
        .where(F.col("position") <= top_k)
    )


def _apply_tfidf_weights(purchases: DataFrame) -> DataFrame:
    """Weight purchases by TF-IDF, L2-normalised per customer so large customers do not dominate.

    A product with a single buyer carries no signal and gets zero weight.
    """
    n_customers = purchases.select("customer_id").distinct().count()
    buyers = F.col("buyers")
    popularity = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    tf_idf = F.when(
        buyers > 1, F.log1p("orders") * F.log(n_customers / buyers)
    ).otherwise(0.0)
    raw_weights = join_group_summary(purchases, popularity, ["product_id"]).withColumn(
        "tf_idf", tf_idf
    )
    norms = raw_weights.groupBy("customer_id").agg(
        F.sqrt(F.sum(F.pow("tf_idf", 2))).alias("length")
    )
    weight = F.zeroifnull(F.try_divide("tf_idf", "length")).alias("weight")
    return materialize(
        join_group_summary(raw_weights, norms, ["customer_id"]).select(
            "customer_id", "product_id", weight
        )
    )


def _detect_communities(purchases: DataFrame) -> DataFrame:
    """Assign each customer a community by label propagation, seeded with one label per product."""
    customer_labels = _select_top_community(
        purchases.withColumn("circle", F.col("product_id")), "customer_id"
    )
    for _ in range(PROPAGATION_PASSES):
        product_labels = _select_top_community(
            join_group_summary(purchases, customer_labels, ["customer_id"]),
            "product_id",
        )
        votes = join_group_summary(purchases, product_labels, ["product_id"])
        customer_labels = _select_top_community(
            votes.withColumn("weight", F.expr("weight * majority")), "customer_id"
        )
    return materialize(customer_labels.drop("majority"))


def _select_top_community(votes: DataFrame, key_col: str) -> DataFrame:
    """Return the highest-weighted community per ``key_col`` and its share of the total weight."""
    # Sum integer millionths: the result is order-independent, so partitioning cannot affect ties.
    scaled_weight_sum = F.sum(F.round(F.col("weight") * 1e6).cast("bigint")).alias(
        "points"
    )
    vote_totals = votes.groupBy(key_col, "circle").agg(scaled_weight_sum)
    return vote_totals.groupBy(key_col).agg(
        F.max_by("circle", F.struct("points", "circle")).alias("circle"),
        F.zeroifnull(F.try_divide(F.max("points"), F.sum("points"))).alias("majority"),
    )


def _rank_community_products(
    member_purchases: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Rank and score products by buyer count within each community."""
    buyer_counts = materialize(
        member_purchases.groupBy("circle", "product_id").agg(
            F.count("*").alias("buyers")
        )
    )
    window = RangedWindow(buyer_counts, [-F.col("buyers"), "product_id"], ["circle"])
    community_sizes = memberships.groupBy("circle").agg(F.count("*").alias("members"))
    score = F.col("buyers") / (F.col("members") + _PRIOR_MEMBERS)
    return join_group_summary(
        window.row_number(buyer_counts, "place"), community_sizes, ["circle"]
    ).select("circle", "place", "product_id", score.alias("score"))

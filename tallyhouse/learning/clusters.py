"""Customer clustering by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis.customers import filter_reportable_sales
from tallyhouse.settings import RunSettings
from tallyhouse.sources.scratch import materialize

_RFM_COLUMNS = ("recency_days", "total_orders", "revenue_usd")


def cluster_customers_by_rfm(
    sales: DataFrame, settings: RunSettings, num_clusters: int = 5
) -> DataFrame:
    """Cluster the customers with positive revenue by recency, order count and revenue.

    The features are skewed, so they are log-transformed and standardized to mean 0 and variance 1
    before k-means. Only sales before the as-of date are included.
    """
    customers = materialize(
        filter_reportable_sales(sales, settings)
        .where(F.col("order_date") < settings.as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(settings.as_of), F.max("order_date")).alias(
                "recency_days"
            ),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("extended_price_usd").alias("revenue_usd"),
        )
        .where(F.col("revenue_usd") > 0)
    )
    log_features = [F.log(name) for name in _RFM_COLUMNS]
    ((customer_count, *feature_stats),) = customers.agg(
        F.count("*"),
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features),
    ).collect()
    if not customer_count:
        return customers.withColumn("cluster", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        k=num_clusters, predictionCol="cluster", seed=0, maxIter=50, tol=0.01
    )
    return k_means.fit(features_df).transform(features_df).drop("features")

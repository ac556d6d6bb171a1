"""Predict customer churn and late-shipment risk."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.learning.classifier import predict


def predict_churn_risk(orders: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """Predict the churn probability of each customer who ordered before ``cutoff``.

    Churn means no order in the next ``months`` months. The model is trained on a snapshot taken
    ``months`` earlier, so its labels are known by the cutoff. The returned ``churned`` column is
    the observed outcome and does not affect the prediction.
    """
    orders = orders.select("customer_id", "order_date").dropna()
    history = orders.where(F.col("order_date") < cutoff)
    train_df = _build_churn_features(
        history, F.add_months(F.lit(cutoff), -months), months
    )
    assembler = VectorAssembler(
        inputCols=["log_orders", "log_recent_orders", "log_recency", "log_age"],
        outputCol="features",
    )
    scoring_df = _build_churn_features(orders, F.lit(cutoff), months)
    return predict(
        train_df, "churned", assembler, scoring_df, "churn_probability"
    ).select(
        "customer_id", "prior_orders", "recency_days", "churned", "churn_probability"
    )


def predict_late_shipment_risk(orders: DataFrame, year: int) -> DataFrame:
    """Predict the late-shipment probability of each shipped order placed in ``year``.

    The model is trained on orders placed and shipped before that year, and uses only features
    available at order time: territory, month and promised lead time.
    """
    lead_days = F.greatest(F.datediff("required_date", "order_date"), F.lit(1))
    shipped_orders = orders.dropna(
        subset=["order_date", "required_date", "shipped_date"]
    ).withColumns(
        {
            "is_late": F.col("shipped_date") > F.col("required_date"),
            "month": F.month("order_date"),
            "lead_band": F.floor(F.log2(lead_days / 7)),
        }
    )
    input_cols = ["territory_id", "month", "lead_band"]
    hasher = FeatureHasher(
        inputCols=input_cols,
        categoricalCols=input_cols,
        numFeatures=1 << 14,
        outputCol="features",
    )
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    train_df = shipped_orders.where(
        F.greatest("order_date", "shipped_date") < year_start
    )
    scoring_df = shipped_orders.where(F.col("order_date").between(year_start, year_end))
    return predict(train_df, "is_late", hasher, scoring_df, "late_probability").select(
        "order_id", "is_late", "late_probability"
    )


def _build_churn_features(orders: DataFrame, cutoff: Column, months: int) -> DataFrame:
    """Build per-customer features as of ``cutoff`` and the churn label for the following period."""
    order_date = F.col("order_date")
    is_prior = order_date < cutoff
    prior_order_date = F.when(is_prior, order_date)
    customer_stats = orders.groupBy("customer_id").agg(
        F.count_if(is_prior).alias("prior_orders"),
        F.count_if(is_prior & (order_date >= F.add_months(cutoff, -months))).alias(
            "recent_orders"
        ),
        F.datediff(cutoff, F.max(prior_order_date)).alias("recency_days"),
        F.datediff(cutoff, F.min(prior_order_date)).alias("age_days"),
        (
            F.count_if(~is_prior & (order_date < F.add_months(cutoff, months))) == 0
        ).alias("churned"),
    )
    return customer_stats.where(F.col("prior_orders") > 0).withColumns(
        {
            "log_orders": F.log("prior_orders"),
            "log_recent_orders": F.log1p("recent_orders"),
            "log_recency": F.log("recency_days"),
            "log_age": F.log("age_days"),
        }
    )

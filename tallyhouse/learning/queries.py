"""Entry points that train one model on a directory of raw exports and return its predictions.

The final months of data are held out so that predictions can be compared with actuals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.frames import present
from tallyhouse.learning.clusters import cluster_customers_by_rfm
from tallyhouse.learning.forecast import forecast_demand
from tallyhouse.learning.recommendations import recommend
from tallyhouse.learning.risks import predict_churn_risk, predict_late_shipment_risk
from tallyhouse.settings import RunSettings
from tallyhouse.sources.exports import Exports, TableSource
from tallyhouse.star.pricing import sales_lines, join_order_headers

CUTOFF = date(2024, 7, 1)


def customer_behaviour_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customers into five clusters by recency, order count and revenue."""
    return present(
        cluster_customers_by_rfm(sales_lines(Exports(spark, source_dir)), RunSettings())
    )


def customer_churn_model(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of placing no order in the six months from ``cutoff``."""
    return present(
        predict_churn_risk(Exports(spark, source_dir).read("raw_sales_orders"), cutoff)
    )


def late_shipment_model(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Predict the probability that each order in ``year`` ships late, training on prior years."""
    return predict_late_shipment_risk(
        Exports(spark, source_dir).read("raw_sales_orders"), year
    )


def product_demand_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual units per product for six months from the ``cutoff`` month."""
    start = RunSettings().report_start
    history_months = (cutoff.year - start.year) * 12 + cutoff.month - start.month
    return forecast_demand(
        _read_lines_with_orders(Exports(spark, source_dir)), start, history_months
    )


def product_recommendations(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five new products per customer, based on purchases before ``cutoff``."""
    lines = _read_lines_with_orders(Exports(spark, source_dir))
    history = lines.where(F.col("order_date") < cutoff).dropna(
        subset=["customer_id", "product_id"]
    )
    return present(recommend(history))


def _read_lines_with_orders(raw: TableSource) -> DataFrame:
    return join_order_headers(
        raw.read("raw_sales_order_lines"), raw.read("raw_sales_orders")
    )

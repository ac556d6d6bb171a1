"""Evaluate the models on held-out months and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from tallyhouse.learning import queries
from tallyhouse.learning.forecast import project_totals
from tallyhouse.learning.queries import CUTOFF
from tests.comparison import row_multiset, query_reference_rows, run_sql
from tests.exports import generate_random_tables


def area_under_curve(labels, probabilities):
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = probabilities.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def sql_row_multiset(rows):
    return Counter(tuple(row.values()) for row in rows)


def purchases(export_dir):
    """Return each customer's purchased products, split into before and on or after the cutoff."""
    sql = f"""SELECT DISTINCT customer_id, product_id, order_date >= '{CUTOFF}' AS is_later
              FROM raw_sales_order_lines JOIN raw_sales_orders USING (order_id)
              WHERE customer_id + product_id IS NOT NULL AND order_date IS NOT NULL"""
    splits = defaultdict(set), defaultdict(set)
    for row in run_sql(export_dir, sql).to_pylist():
        splits[row["is_later"]][row["customer_id"]].add(row["product_id"])
    return splits


def get_offers(spark, export_dir):
    recommendations = defaultdict(dict)
    for customer, position, item in queries.product_recommendations(
        spark, export_dir
    ).collect():
        recommendations[customer][position] = item
    return recommendations


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_clusters_are_compact_and_converged(spark, folder):
    customers = queries.customer_behaviour_clusters(spark, folder).toPandas()
    log_features = np.log(customers[["recency_days", "total_orders", "revenue_usd"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.cluster).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[customers.index, customers.cluster].sum()
        <= 0.35 * (scaled_features**2).sum().sum()
    )
    assert (squared_distances.argmin(axis=1) == customers.cluster).mean() >= 0.95


def test_churn_model_meets_auc_and_calibration_thresholds(spark, folder):
    predictions = queries.customer_churn_model(spark, folder).toPandas()
    assert area_under_curve(predictions.churned, predictions.churn_probability) >= 0.75
    assert predictions.churn_probability.mean() == pytest.approx(
        predictions.churned.mean(), abs=0.1
    )


def test_late_shipment_model_meets_auc_and_calibration_thresholds(spark, folder):
    predictions = queries.late_shipment_model(spark, folder).toPandas()
    assert area_under_curve(predictions.is_late, predictions.late_probability) >= 0.75
    assert predictions.late_probability.mean() == pytest.approx(
        predictions.is_late.mean(), abs=0.05
    )


def test_forecast_beats_trailing_year_mean_baseline(spark, large_sample_dir):
    forecasts = queries.product_demand_forecast(spark, large_sample_dir).toPandas()
    squared_errors = (
        forecasts[["forecast_units", "baseline_units"]].sub(
            forecasts.actual_units, axis=0
        )
        ** 2
    )
    assert (forecasts.forecast_units >= 0).all()
    assert squared_errors.forecast_units.sum() < squared_errors.baseline_units.sum()


def test_project_totals_extrapolates_seasonality_and_trend():
    first_year = list(range(10, 130, 10))
    assert project_totals(first_year + [2 * units for units in first_year], 3) == [
        40,
        80,
        120,
    ]
    assert project_totals([0] * 30, 2) == [0, 0]


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    training_purchases, holdout_purchases = purchases(large_sample_dir)
    buyer_counts = Counter(
        item for items in training_purchases.values() for item in items
    )
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    recommendations = get_offers(spark, large_sample_dir)
    hits = 0
    baseline_hits = 0
    for customer, purchased in training_purchases.items():
        baseline_items = (item for item in best_sellers if item not in purchased)
        hits += not holdout_purchases[customer].isdisjoint(
            recommendations[customer].values()
        )
        baseline_hits += not holdout_purchases[customer].isdisjoint(
            islice(baseline_items, 5)
        )
        assert len(set(recommendations[customer].values()) - purchased) == 5
    assert hits > baseline_hits


@pytest.mark.usefixtures("small_ranges")
def test_recommends_five_products_unless_fewer_remain_unpurchased(spark, scrambled_dir):
    training_purchases, _ = purchases(scrambled_dir)
    all_products = set().union(*training_purchases.values())
    recommendations = get_offers(spark, scrambled_dir)
    assert recommendations.keys() <= training_purchases.keys()
    for customer, purchased in training_purchases.items():
        expected_count = min(5, len(all_products - purchased))
        assert sorted(recommendations[customer]) == list(range(1, expected_count + 1))
        assert (
            len(set(recommendations[customer].values()) & (all_products - purchased))
            == expected_count
        )


# Reference queries for each model's non-prediction columns.
REFERENCE_SQL = {
    queries.customer_behaviour_clusters: """
        SELECT customer_id, DATE '2025-01-01' - max(order_date), count(DISTINCT order_id),
               sum(extended_price_usd)::DOUBLE AS revenue
        FROM priced_lines WHERE customer_id IS NOT NULL AND year(order_date) BETWEEN 2022 AND 2024
        GROUP BY customer_id HAVING revenue > 0""",
    queries.customer_churn_model: """
        SELECT customer_id, count(*) FILTER (order_date < '2024-07-01') AS prior_orders,
               DATE '2024-07-01' - max(order_date) FILTER (order_date < '2024-07-01'),
               count(*) FILTER (order_date BETWEEN '2024-07-01' AND '2024-12-31') = 0
        FROM raw_sales_orders WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING prior_orders > 0""",
    queries.late_shipment_model: """
        SELECT order_id, shipped_date > required_date AS is_late
        FROM raw_sales_orders WHERE year(order_date) = 2024 AND is_late IS NOT NULL""",
    queries.product_demand_forecast: """
        SELECT product_id, ahead,
               coalesce(sum(quantity) FILTER (strftime(order_date, '%Y-%m') = ahead), 0),
               coalesce(sum(quantity) FILTER (order_date BETWEEN '2023-07-01' AND '2024-06-30'), 0)
                   / 12
        FROM priced_lines, (SELECT format('2024-{:02d}', range) AS ahead FROM range(7, 13))
        WHERE quantity > 0 AND product_id IS NOT NULL GROUP BY product_id, ahead
        HAVING bool_or(order_date BETWEEN '2022-01-01' AND '2024-06-30')""",
}


@pytest.mark.parametrize("model", REFERENCE_SQL)
def test_rows_match_reference_sql_and_have_valid_predictions(
    spark, scrambled_dir, model
):
    rows = model(spark, scrambled_dir).collect()
    assert Counter(row[:-1] for row in rows) == sql_row_multiset(
        query_reference_rows(scrambled_dir, REFERENCE_SQL[model])
    )
    assert rows and all(0 <= row[-1] < float("inf") for row in rows)


@pytest.mark.parametrize("model", [*REFERENCE_SQL, queries.product_recommendations])
def test_models_handle_sparse_or_empty_history(spark, make_exports, firm_dir, model):
    assert model(spark, make_exports()).isEmpty()
    assert all(row[-1] is not None for row in model(spark, firm_dir).collect())


@pytest.fixture(scope="module")
def other_future_dir(make_exports):
    """Write the scrambled exports with altered orders and order lines on or after the cutoff."""
    tables = generate_random_tables(seed=1)
    holdout_order_ids = set()
    for order in tables["raw_sales_orders"]:
        if order.get("order_date", date.min) >= CUTOFF:
            holdout_order_ids.add(order["order_id"])
            order.update(customer_id=2, status="Cancelled")
            if "shipped_date" in order:
                order["shipped_date"] += timedelta(days=300)
    for line in tables["raw_sales_order_lines"]:
        if line["order_id"] in holdout_order_ids:
            line.update(product_id=3, quantity=77)
    return make_exports(**tables)


@pytest.mark.parametrize(
    "model, outcomes",
    [
        (queries.customer_churn_model, ["churned"]),
        (queries.late_shipment_model, ["is_late"]),
        (queries.product_demand_forecast, ["actual_units"]),
        (queries.product_recommendations, []),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, scrambled_dir, other_future_dir, model, outcomes
):
    original_df = model(spark, scrambled_dir)
    altered_df = model(spark, other_future_dir)
    assert row_multiset(original_df.drop(*outcomes)) == row_multiset(
        altered_df.drop(*outcomes)
    )

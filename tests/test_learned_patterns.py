"""Test that each model recovers a known pattern from a small set of synthetic orders."""

from datetime import date, timedelta

import pytest

from tallyhouse.learning import queries
from tests.comparison import rows_by_key, collect_as_map

MONTHS = [date(2022 + n // 12, n % 12 + 1, 10) for n in range(36)]


@pytest.fixture
def exports_of(make_exports):
    """Return a factory that exports a single-line order per sale, plus one with only its IDs set."""

    def write_exports(sales):
        rows = [
            {"order_id": n, "line_id": n, **sale} for n, sale in enumerate([*sales, {}])
        ]
        return make_exports(raw_sales_orders=rows, raw_sales_order_lines=rows)

    return write_exports


def test_clustering_recovers_five_customer_segments(spark, exports_of):
    segments = [
        (35, 1, 10),
        (35, 20, 10_000),
        (0, 1, 10),
        (0, 20, 10_000),
        (30, 4, 300),
    ]
    sales = [
        {
            "customer_id": 10 * segment_id + n,
            "order_date": MONTHS[month],
            "extended_price": price + n,
        }
        for segment_id, (month, order_count, price) in enumerate(segments)
        for n in range(6)
        for _ in range(order_count)
    ]
    assignments = queries.customer_behaviour_clusters(
        spark, exports_of(sales)
    ).collect()
    assert len({(row.customer_id // 10, row.cluster) for row in assignments}) == 5
    assert {row.cluster for row in assignments} == set(range(5))


def test_churn_model_flags_inactive_customers(spark, exports_of):
    last_active_months = dict(enumerate([*range(20), *[35] * 20]))
    sales = [
        {"customer_id": customer, "order_date": order_date}
        for customer, last_month in last_active_months.items()
        for order_date in MONTHS[: last_month + 1]
    ]
    predictions = queries.customer_churn_model(spark, exports_of(sales)).collect()
    assert sum(row.churned for row in predictions) == 20
    assert all(abs(row.churn_probability - row.churned) < 0.2 for row in predictions)


def test_late_shipment_model_learns_from_territory_history(spark, exports_of):
    def make_order(territory, order_date, days_to_ship):
        required_date = order_date + timedelta(days=10)
        shipped_date = order_date + timedelta(days=days_to_ship)
        dates = {
            "order_date": order_date,
            "required_date": required_date,
            "shipped_date": shipped_date,
        }
        return {"territory_id": territory, **dates}

    holdout_orders = [
        make_order(territory, MONTHS[30], 5) for territory in (1, 2, 99, None)
    ]
    training_orders = [
        make_order(*args) for day in MONTHS[:24] for args in ((1, day, 5), (2, day, 15))
    ]
    predictions_df = queries.late_shipment_model(
        spark, exports_of(holdout_orders + training_orders)
    )
    probabilities = collect_as_map(predictions_df, "order_id", "late_probability")
    assert probabilities[0] < 0.1 < min(probabilities[2], probabilities[3])
    assert probabilities[1] > 0.9 > max(probabilities[2], probabilities[3])


def test_forecast_captures_yearly_seasonality_per_product(spark, exports_of):
    sales = [
        {
            "product_id": scale,
            "order_date": order_date,
            "quantity": scale * (3 if order_date.month == 11 else 1),
        }
        for order_date in MONTHS
        for scale in (1, 7)
    ]
    forecast_df = queries.product_demand_forecast(spark, exports_of(sales))
    forecasts = rows_by_key(forecast_df, "product_id", "year_month")
    assert forecasts[7, "2024-11"].forecast_units == 21
    assert all(row.forecast_units == row.actual_units for row in forecasts.values())


def test_top_recommendation_comes_from_customer_segment(spark, exports_of):
    segment_sizes = {100: 24, 200: 16, 300: 16}
    held_out_products = {
        segment + n: segment + n % 4
        for segment, size in segment_sizes.items()
        for n in range(size)
    }
    sales = [
        {"customer_id": customer, "product_id": product, "order_date": MONTHS[0]}
        for customer in held_out_products
        for product in range(customer // 100 * 100, customer // 100 * 100 + 4)
        if product != held_out_products[customer]
    ]
    recommendations_df = queries.product_recommendations(spark, exports_of(sales))
    assert (
        collect_as_map(
            recommendations_df.where("position = 1"), "customer_id", "product_id"
        )
        == held_out_products
    )


def test_lower_weight_purchases_also_affect_recommendations(spark, exports_of):
    purchases = {
        segment + n: range(segment, segment + 8)
        for segment in (100, 200)
        for n in range(12)
    }
    purchases |= {1000 + n: [1000 + n] for n in range(400)}
    # Customers 1 and 2 share their three highest-weighted purchases and differ only in the rest.
    purchases |= {1: [1, 2, 3, *range(101, 108)], 2: [1, 2, 3, *range(201, 208)]}
    sales = [
        {"customer_id": customer, "product_id": product, "order_date": MONTHS[0]}
        for customer, products in purchases.items()
        for product in products
    ]
    recommendations_df = queries.product_recommendations(spark, exports_of(sales))
    top_products = collect_as_map(
        recommendations_df.where("position = 1 AND customer_id < 3"),
        "customer_id",
        "product_id",
    )
    assert top_products == {1: 100, 2: 200}

"""Tests for reports and analyses on small synthetic datasets with hand-calculated results."""

from datetime import date

import pytest

from tallyhouse.datasets import discover_datasets
from tests.comparison import rows_by_key
from tests.exports import make_rows


@pytest.fixture
def rows(spark):
    """Return a function that runs a dataset on an exports directory and collects a set of rows."""
    return lambda name, exports_dir: set(
        map(tuple, discover_datasets()[name](spark, exports_dir).collect())
    )


@pytest.fixture
def sales(make_exports):
    """Return a function that writes a single-line order per input row, plus any extra tables."""

    def write_sales(columns, *values, **tables):
        records = [
            {"order_id": i, "line_id": i, **row}
            for i, row in enumerate(make_rows(columns, *values))
        ]
        return make_exports(
            raw_sales_orders=records, raw_sales_order_lines=records, **tables
        )

    return write_sales


def test_cohort_starts_at_first_sale_in_reporting_period(rows, sales):
    exports_dir = sales(
        "customer_id order_date extended_price",
        (1, "2021-06-01", 1000),
        (1, "2022-11-30", 10),
        (2, "2022-11-01", 20),
        (1, "2023-01-01", 1),
        (1, "2023-01-31", 2),
        (3, "2023-01-15", None),
        (None, "2023-01-15", 1000),
        (2, "2025-01-01", 1000),
    )
    assert rows("customer_cohort_retention", exports_dir) == {
        ("2022-11", 0, 2, 2, 1.0, 30.0),
        ("2022-11", 2, 2, 1, 0.5, 3.0),
        ("2023-01", 0, 1, 1, 1.0, None),
    }


def test_customer_segments_use_per_year_thresholds(rows, sales):
    exports_dir = sales(
        "customer_id order_date extended_price",
        *((n, "2022-05-05", 10 * n) for n in range(1, 6)),
        (1, "2023-05-05", 7),
        (5, "2023-05-05", None),
    )
    assert rows("segment_migration", exports_dir) == {
        (2023, "SMB", "Enterprise", 1, -3.0),
        (2023, "SMB", "Inactive", 1, -20.0),
        (2023, "Mid-Market", "Inactive", 2, -70.0),
        (2023, "Enterprise", "Inactive", 1, -50.0),
        (2024, "Enterprise", "Inactive", 1, -7.0),
    }


def test_top_products_use_net_revenue_and_share_of_customer_total(rows, sales):
    purchases = [
        (1, 9, 100),
        (1, 9, -60),
        (1, 8, 20),
        (1, 7, 20),
        (1, 6, 20),
        (1, None, 500),
    ]
    exports_dir = sales(
        "customer_id product_id extended_price", *purchases, (2, 9, 5), (2, 8, -5)
    )
    assert rows("top_products_per_customer", exports_dir) == {
        (1, 1, 9, 40.0, 0.4),
        (1, 2, 6, 20.0, 0.2),
        (1, 3, 7, 20.0, 0.2),
        (2, 1, 9, 5.0, None),
        (2, 2, 8, -5.0, None),
    }


def test_shipping_times_exclude_orders_shipped_before_order_date(rows, sales):
    exports_dir = sales(
        "territory_id order_date shipped_date required_date",
        (1, "2030-03-10", "2030-03-10", "2030-03-10"),
        (1, "2030-03-10", "2030-03-12", "2030-03-11"),
        (1, "2030-03-10", "2030-03-13", None),
        (1, "2030-03-31", "2030-04-10", "2030-04-20"),
        (1, "2030-03-10", "2030-03-09", "2030-03-01"),
        (None, "2022-01-01", None, None),
        (1, None, "2022-01-01", None),
    )
    assert rows("shipping_performance", exports_dir) == {
        (1, "2030-03", 5, 4, 1, 3.75, 2, 10),
        (None, "2022-01", 1, 0, 0, None, None, None),
    }


def test_revenue_uses_customer_territory_as_of_end_of_order_date(rows, sales):
    exports_dir = sales(
        "customer_id order_date extended_price",
        (1, "2021-12-31", 1),
        (1, "2023-05-31", 20),
        (1, "2023-06-01", 300),
        (2, "2023-06-01", 4000),
        raw_customers=make_rows("customer_id territory_id", (1, 10)),
        raw_customer_updates=make_rows(
            "update_id customer_id territory_id created_at",
            (1, 1, 20, "2023-06-01 23:00:00"),
        ),
    )
    assert rows("revenue_by_historic_territory", exports_dir) == {
        (None, 2021, 1.0, 1, None),
        (10, 2023, 20.0, 1, 20.0),
        (20, 2023, 300.0, 1, None),
        (None, 2023, 4000.0, 1, None),
    }


def test_detects_orders_booked_outside_customer_territory(rows, firm_dir):
    assert rows("dq_territory_mismatch", firm_dir) == {
        (20, 10, 1, 100.0, True),
        (40, 10, 1, 0.0, True),
    }


def test_overview_covers_years_with_and_without_sales(rows, firm_dir):
    actual = rows("report_overview_by_year", firm_dir)
    assert {row[1:] for row in actual if row[0] == 2023} == {
        ("card", "Total Revenue", 600.0),
        ("card", "Gross Profit", 305.0),
        ("card", "Total Orders", 2.0),
        ("card", "Gross Margin %", 305 / 600),
        ("month", "2023-06", 600.0),
        ("territory", "Overseas", 500.0),
        ("territory", "House", 100.0),
        ("segment", "Mid-Market", 500.0),
        ("segment", "SMB", 100.0),
    }
    assert [(row[1], row[3]) for row in actual if row[0] == 2025] == [
        ("card", None)
    ] * 4


def test_ship_month_is_null_when_unshipped_or_outside_calendar(rows, firm_dir):
    assert rows("metric_by_ship_month", firm_dir) == {
        ("2022-01", 812.0, 1, None, 0),
        ("2022-02", None, 0, 812.0, 1),
        ("2022-03", 188.0, 2, 100.0, 1),
        ("2022-05", 0.0, 1, None, 0),
        ("2023-06", 600.0, 2, None, 0),
        ("2024-02", 0.0, 1, None, 0),
        ("2024-03", None, 0, 0.0, 1),
        ("2024-12", 500.0, 1, None, 0),
        (None, 7.0, 2, 1195.0, 7),
    }


def test_daily_metrics_include_every_calendar_day(spark, firm_dir):
    daily_df = discover_datasets()["metric_by_day"](spark, firm_dir)
    rows_by_date = rows_by_key(
        daily_df["date_key", "day_name", "total_revenue", "total_orders"], "date_key"
    )
    assert len(rows_by_date) == 1461
    assert rows_by_date[20220101][1:] == ("Saturday", 812.0, 1)
    assert rows_by_date[20230101][1:] == ("Sunday", None, 0)
    assert rows_by_date[20240229][1:] == ("Thursday", 0.0, 1)


def test_orders_are_counted_once_per_category(rows, firm_dir):
    actual = {
        row[2]: row[4:] for row in rows("gold_product_category_performance", firm_dir)
    }
    assert actual == {
        "Machines": (
            1,
            1488,
            9,
            723,
            0.4859,
            165.33,
            4,
            0.7062,
            988,
            500,
            None,
            -0.4939,
            None,
            1,
        ),
        None: (1, 600, 2, 560, 0.9333, 300, 3, 0.2848, None, 100, 500, None, 4, 2),
        "Supplies": (1, 19, 14, 5, 0.2632, 1.36, 4, 0.009, 12, None, 0, None, None, 3),
    }


def test_firm_revenue_aggregates_all_accounts(rows, sales):
    # Synthetic email addresses.
    accounts = [
        (1, "a@x.example"),
        (2, "A@x.example"),
        (3, "a@x.example"),
        (4, "b@x.example"),
    ]
    exports_dir = sales(
        "customer_id extended_price",
        (1, 10),
        (2, 20),
        (2, 10),
        (9, 500),
        raw_customers=make_rows("customer_id contact_email", *accounts),
    )
    assert rows("firm_revenue", exports_dir) == {
        (1, 3, 2, 3, 40.0, 0.75),
        (4, 1, 0, 0, None, None),
    }


def test_discount_leakage_excludes_returns(rows, sales):
    lines = [(2, 50, 90, 10), (1, 100, 60, 75), (-1, 100, -60, 0), (1, None, 5, 0)]
    columns = "employee_id order_date quantity unit_price extended_price unit_cost_usd"
    exports_dir = sales(columns, *((7, "2023-01-01", *line) for line in lines))
    assert rows("discount_leakage", exports_dir) == {
        (7, 2023, 2, 150.0, 50.0, 0.25, 1, 15.0)
    }


def test_only_returned_products_have_a_return_rate(rows, sales):
    lines = [(1, 5, 50), (1, 3, 30), (1, -2, -18), (2, 4, 40), (3, -1, -7)]
    exports_dir = sales("product_id quantity extended_price", *lines)
    assert rows("product_returns", exports_dir) == {
        (1, 8, 2, 0.25, 18.0),
        (3, 0, 1, None, 7.0),
    }


def test_status_duration_spans_first_version_to_next_transition(rows, sales):
    exports_dir = sales(
        "status",
        ("Processing",),
        ("Processing",),
        raw_order_updates=make_rows(
            "update_id order_id status created_at",
            (1, 0, "Processing", "2022-01-03 00:00:00"),
            (2, 0, "Shipped", "2022-01-06 00:00:00"),
            (2, 0, "Shipped", "2022-01-06 00:00:00"),
            (3, 0, None, "2022-01-06 12:00:00"),
            (4, 1, "Cancelled", "2022-01-03 00:00:00"),
            (5, 1, "Shipped", "2022-01-03 00:00:00"),
        ),
    )
    assert rows("order_status_transitions", exports_dir) == {
        ("Processing", "Shipped", 2, 3.5, 5),
        ("Shipped", None, 1, 0.0, 0),
    }


def test_product_bundle_support_and_lift(rows, make_exports):
    baskets = [[1, 2, 2]] * 10 + [[1, 3]] * 9 + [[1]] + [[4]] * 20 + [[None]]
    lines = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    exports_dir = make_exports(
        raw_sales_order_lines=make_rows("order_id product_id", *lines)
    )
    assert rows("frequent_product_bundles", exports_dir) == {
        (1, 2, None, None, 2, 10, 0.25, 2.0)
    }


def test_credit_exposure_uses_point_in_time_credit_limit(rows, sales):
    exports_dir = sales(
        "customer_id order_date shipped_date status extended_price",
        (1, "2021-12-01", "2021-12-31", None, 999),
        (1, "2022-02-01", "2022-02-04", None, 100),
        (1, "2022-02-02", None, None, 60),
        (1, "2022-02-03", None, " CANCELLED", 999),
        (1, "2022-02-04", None, None, 1),
        (1, "2022-02-05", None, None, None),
        (1, "2022-02-06", None, None, 999),
        raw_customers=make_rows("customer_id credit_limit_usd", (1, 100)),
        raw_customer_updates=make_rows(
            "update_id customer_id credit_limit_usd created_at",
            (1, 1, 0, "2022-02-05 23:00:00"),
            (2, 1, None, "2022-02-06 01:00:00"),
        ),
    )
    assert rows("customer_credit_exposure", exports_dir) == {
        (1, date(2022, 2, 2), 2, 160.0, 100.0),
        (1, date(2022, 2, 3), 2, 160.0, 100.0),
        (1, date(2022, 2, 5), 3, 61.0, 0.0),
    }


def test_extreme_currency_conversions_and_costs_do_not_overflow(spark, sales):
    exports_dir = sales(
        "currency_code order_date extended_price quantity unit_cost_usd",
        ("EUR", "2022-01-01", "10000000000.00", 1, 0),
        ("USD", "2022-01-01", "1.00", 2_000_000_000, "1000000000000000.00"),
        raw_exchange_rates=make_rows(
            "rate_id rate_date to_currency exchange_rate",
            (1, "2022-01-01", "EUR", "0.000001"),
        ),
    )
    lines_df = discover_datasets()["sales_lines_usd"](spark, exports_dir).sort(
        "line_id"
    )
    amounts = lines_df[
        "extended_price_usd", "standard_cost_usd", "gross_margin_pct"
    ].collect()
    assert amounts == [(1e16, 0.0, 1.0), (1.0, 2e24, -2e24)]


def test_revenue_movements_distinguish_new_from_reactivated_customers(rows, sales):
    exports_dir = sales(
        "customer_id order_date extended_price",
        (1, "2022-12-31", 10),
        (1, "2024-01-01", 7),
        (2, "2021-05-05", 1000),
        (2, "2023-05-05", 20),
        (2, "2024-05-05", 20),
        (3, "2022-05-05", 5),
        (3, "2023-05-05", 4),
        (3, "2023-06-06", 4),
        (3, "2024-05-05", None),
        (None, "2023-05-05", 1000),
    )
    assert rows("customer_revenue_movements", exports_dir) == {
        (2023, "lost", 1, 10.0, 0.0, -10.0),
        (2023, "new", 1, 0.0, 20.0, 20.0),
        (2023, "grown", 1, 5.0, 8.0, 3.0),
        (2024, "won_back", 1, 0.0, 7.0, 7.0),
        (2024, "level", 1, 20.0, 20.0, 0.0),
        (2024, "shrunk", 1, 8.0, 0.0, -8.0),
    }


def test_overdue_reorders_ignore_returns_and_cancelled_orders(rows, sales):
    exports_dir = sales(
        "customer_id product_id order_date quantity extended_price status",
        *((1, 1, f"2024-12-{day}", 1, 10, None) for day in (10, 14, 20, 20)),
        (1, 1, "2024-12-29", -1, -10, "Shipped"),
        (1, 1, "2024-12-30", 1, 10, " CANCELLED"),
        *((1, 2, f"2024-12-{day}", 1, 10, None) for day in (11, 15, 21)),
        *((2, 1, f"2022-01-{day}", 1, 10, None) for day in (10, 11, 11)),
    )
    assert rows("overdue_reorders", exports_dir) == {
        (1, 1, 3, date(2024, 12, 20), 5.0, 11, 13.33)
    }


def test_late_arrivals_use_later_of_line_and_header_timestamps(rows, make_exports):
    exports_dir = make_exports(
        raw_sales_orders=make_rows(
            "order_id order_date created_at",
            (1, "2024-02-10", "2024-02-10 09:00:00"),
            (2, "2024-02-28", "2024-03-05 09:00:00"),
            (3, "2024-03-01", "2024-03-01 09:00:00"),
            (4, None, "2024-03-01 09:00:00"),
        ),
        raw_sales_order_lines=make_rows(
            "line_id order_id extended_price created_at",
            (1, 1, 1, "2024-02-29 23:59:59"),
            (2, 1, 2, "2024-03-01 00:00:00"),
            (3, 2, 4, "2024-02-28 09:00:00"),
            (4, 3, None, "2024-03-01 09:00:00"),
            (5, 4, 8, "2024-03-01 09:00:00"),
        ),
    )
    assert rows("dq_late_arrivals", exports_dir) == {
        ("2024-02", 3, 7.0, 2, 6.0, 5),
        ("2024-03", 1, 0.0, 0, 0.0, 0),
    }


def test_daily_volume_uses_same_weekday_baseline(rows, sales):
    monday_counts = {"2021-12-27": 9, "2022-01-03": 2, "2022-01-10": 4, "2022-01-24": 5}
    exports_dir = sales(
        "order_date",
        *((day,) for day, count in monday_counts.items() for _ in range(count)),
    )
    actual = rows("dq_daily_volume", exports_dir)
    assert len(actual) == 365 + 365 + 366
    assert actual >= {
        (date(2022, 1, 3), 2, None, "OK"),
        (date(2022, 1, 10), 4, 2.0, "OK"),
        (date(2022, 1, 11), 0, 0.0, "OK"),
        (date(2022, 1, 17), 0, 3.0, "LOW"),
        (date(2022, 1, 24), 5, 2.0, "HIGH"),
        (date(2022, 2, 21), 0, 1.25, "LOW"),
        (date(2022, 2, 28), 0, 0.0, "OK"),
    }

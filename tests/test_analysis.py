"""Check analysis queries against hand-calculated results."""

from datetime import date

from tallyhouse.analysis import queries
from tests.comparison import rows_by_key, collect_as_map
from tests.exports import make_rows


def test_missing_fx_rate_is_forward_filled(spark, firm_dir):
    orders = rows_by_key(queries.fx_carry_forward(spark, firm_dir), "order_id")
    assert (orders[3].rate_age_days, orders[3].fx_rate, orders[3].amount_usd) == (
        1,
        0.88,
        100.0,
    )
    assert (orders[10].amount_local, orders[10].amount_usd) == (7.0, None)


def test_constant_currency_growth_excludes_fx_effect(spark, make_exports):
    export_dir = make_exports(
        raw_exchange_rates=make_rows(
            "rate_id rate_date to_currency exchange_rate",
            (1, "2023-02-28", "EUR", "1"),
            (2, "2024-02-29", "EUR", "0.8"),
        ),
        raw_sales_orders=make_rows(
            "order_id order_date currency_code",
            (1, "2023-02-28", "EUR"),
            (2, "2024-02-29", "EUR"),
        ),
        raw_sales_order_lines=make_rows("order_id extended_price", (1, 100), (2, 100)),
    )
    row = rows_by_key(queries.constant_currency_growth(spark, export_dir), "year")[2024]
    assert (row.reported_growth, row.constant_growth, row.fx_effect_usd) == (
        0.25,
        0.0,
        25.0,
    )


def test_backlog_includes_order_date_and_excludes_ship_date(spark, firm_dir):
    backlog_df = queries.daily_order_backlog(spark, firm_dir).where("territory_id = 20")
    usd_by_date = collect_as_map(
        backlog_df.where("open_orders > 0"), "backlog_date", "backlog_usd"
    )
    assert usd_by_date == {
        date(2022, 3, 1): 100.0,
        date(2022, 3, 2): 100.0,
        date(2024, 12, 31): 500.0,
    }


def test_customer_trend_fills_missing_months(spark, firm_dir):
    trend_df = queries.customer_monthly_trend(spark, firm_dir)
    rows_by_month = rows_by_key(trend_df.where("customer_id = 1"), "year_month")
    assert len(rows_by_month) == 36
    assert rows_by_month["2022-04"][2:] == (0.0, 188.0, 1000.0, None, None)
    assert rows_by_month["2023-01"][2:] == (0.0, 0.0, 0.0, 812.0, -1.0)


def test_abc_class_ends_at_product_reaching_cumulative_share_threshold(
    spark, make_exports
):
    revenue_by_product = {1: 80, 2: 15, 3: 5, 4: 0}
    export_dir = make_exports(
        raw_sales_orders=[{"order_id": 1}],
        raw_sales_order_lines=[
            {"order_id": 1, "product_id": product_id, "extended_price": revenue}
            for product_id, revenue in revenue_by_product.items()
        ],
    )
    classes = collect_as_map(
        queries.product_abc_classes(spark, export_dir), "product_id", "abc_class"
    )
    assert classes == {1: "A", 2: "B", 3: "C"}


def test_price_volume_bridge_reconciles_year_over_year_revenue(spark, make_exports):
    export_dir = make_exports(
        raw_sales_orders=make_rows(
            "order_id order_date", (1, "2023-05-01"), (2, "2024-05-01")
        ),
        raw_sales_order_lines=make_rows(
            "order_id product_id quantity extended_price",
            (1, 1, 10, 100),
            (2, 1, 12, 150),
            (1, 2, 1, 7),
            (2, 3, 1, 9),
        ),
    )
    assert queries.price_volume_bridge(spark, export_dir).collect() == [
        (None, 107, 20, 30, 9, -7, 159)
    ]


def test_duplicate_customers_match_transitively_by_contact_ignoring_placeholders(
    spark, make_exports
):
    # These contact details are synthetic.
    customers = make_rows(
        "customer_id contact_email phone",
        (3, "kim@firm.example", None),
        (2, " KIM@firm.example", "555 0100 200"),
        (1, None, "(555) 0100-200"),
        (4, "none", "555"),
        (5, "none", "555"),
    )
    groups_df = queries.customer_duplicate_groups(
        spark, make_exports(raw_customers=customers)
    )
    assert sorted(groups_df.collect()) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]

"""Source exports for a fictional company, with one order per warehouse business rule.

Revenue in USD is 1000.00 for customer 1, 500.00 each for customers 2 and 3, 100.00 for customer 4
and 0.00 for customer 7. Customer 5 has no orders; customer 6's only order line has a null amount.
"""

from tests.exports import make_rows

SMALL_FIRM = {
    "raw_territories": make_rows(
        "territory_id territory_name territory_type",
        (20, "Overseas", "International"),
        (10, "North", "Domestic"),
        (30, "House", None),
        (40, "South", "domestic"),
    ),
    "raw_currencies": make_rows(
        "currency_code currency_symbol",
        ("USD", "$"),
        ("eur", None),
        ("JPY", "¥"),
        ("EUR", "€"),
    ),
    "raw_product_categories": make_rows(
        "category_id category_name is_capital_equip",
        (5, "Machines", True),
        (8, "Supplies", False),
    ),
    "raw_products": make_rows(
        "product_id category_id product_name list_price_usd standard_cost_usd",
        (100, 5, "Lathe", "200.00", "84.99"),
        (200, 8, "Oil", "0.00", "1.00"),
        (2**40, 99, "Manual", None, None),
        (300, 8, "Never sold", "5.00", "6.00"),
    ),
    "raw_employees": make_rows(
        "employee_id first_name last_name territory_id hire_date",
        (1, "Kim", "Sample", 10, "2020-01-01"),
        (2, None, None, 99, None),
        (3, None, "Sample", None, "2025-07-02"),
    ),
    "raw_customers": make_rows(
        "customer_id company_name territory_id city postal_code country_code",
        (1, "Alpha", 10, "Anvil", "01234", "XH"),
        (2, "Beta", 20, "Bellow", None, "XB"),
        (3, "Gamma", 20, None, None, "XA"),
        (4, "Delta", 30, None, None, None),
        (5, "Idle", 10, None, None, "XH"),
        (6, "Blank", 99, None, None, "XH"),
        (7, "Even", 10, None, None, "XH"),
    ),
    "raw_exchange_rates": make_rows(
        "rate_id rate_date to_currency exchange_rate",
        (1, "2022-01-01", "USD", "2"),
        (2, "2022-03-01", "EUR", "0.80"),
        (3, "2022-03-01", "EUR", "0.88"),
        (4, "2022-03-01", "EUR", "0"),
        (5, "2022-03-02", "EUR", "0"),
        (6, "2024-02-29", "JPY", "40"),
    ),
    "raw_sales_orders": make_rows(
        "order_id customer_id employee_id territory_id "
        "order_date shipped_date currency_code status",
        (1, 1, 1, 10, "2022-01-01", "2022-02-05", "USD", "Shipped"),
        (2, 1, 1, 20, "2022-03-01", "2022-03-03", "EUR", "Shipped"),
        (3, 1, 1, 10, "2022-03-02", None, "EUR", "Processing"),
        (4, 1, 1, 10, "2024-02-29", "2024-03-01", "JPY", "Shipped"),
        (5, 2, 2, 20, "2023-06-15", None, "USD", "Cancelled"),
        (6, 3, 2, 20, "2024-12-31", "2026-01-02", "USD", "Shipped"),
        (7, 4, 3, 30, "2023-06-01", None, "USD", None),
        (8, 6, 9, 99, None, None, None, None),
        (9, 7, 1, 40, "2022-05-05", None, "USD", "Processing"),
        (10, 999, 1, 10, "2032-01-01", None, "USD ", "Processing"),
        (11, 1, 1, 10, "2023-01-01", None, "USD", "Processing"),
    ),
    "raw_sales_order_lines": make_rows(
        "line_id order_id line_number product_id quantity extended_price unit_cost_usd",
        (2, 1, 2, 100, 2, "400.00", "85.00"),
        (2, 1, 2, 100, 2, "400.00", "85.00"),
        (3, 1, 1, 200, 12, "12.00", "1.00"),
        (4, 2, 1, 100, 1, "88.00", "85.00"),
        (5, 3, 1, 100, 1, "88.00", "85.00"),
        (6, 4, 1, 200, 1, "23.00", "0.10"),
        (7, 4, 1, 200, -1, "-23.00", "0.10"),
        (8, 5, 1, 100, 3, "500.00", "85.00"),
        (9, 6, 1, 2**40, 1, "500.00", "0.00"),
        (10, 7, 1, 555, 1, "100.00", "40.00"),
        (11, 8, 1, None, None, None, None),
        (12, 9, 1, 200, 1, "0.00", "1.00"),
        (13, 10, 1, 200, 1, "7.00", "1.00"),
        (14, 404, 1, 200, 1, "2000.00", "1.00"),
    ),
}

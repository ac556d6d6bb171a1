WITH counts (table_name, expected_rows, row_count) AS (
    SELECT 'raw_product_categories', 10, count(*) FROM raw_product_categories
    UNION ALL SELECT 'raw_products', 500, count(*) FROM raw_products
    UNION ALL SELECT 'raw_territories', 13, count(*) FROM raw_territories
    UNION ALL SELECT 'raw_employees', 28, count(*) FROM raw_employees
    UNION ALL SELECT 'raw_currencies', 10, count(*) FROM raw_currencies
    UNION ALL SELECT 'raw_customers', 500, count(*) FROM raw_customers
    UNION ALL SELECT 'raw_exchange_rates', 9864, count(*) FROM raw_exchange_rates
    UNION ALL SELECT 'raw_sales_orders', 50000, count(*) FROM raw_sales_orders
    UNION ALL SELECT 'raw_sales_order_lines', NULL, count(*) FROM raw_sales_order_lines
)
SELECT table_name, row_count, expected_rows::BIGINT AS expected_rows,
       CASE WHEN row_count < 0.98 * expected_rows THEN 'WARN' ELSE 'OK' END AS status
FROM counts

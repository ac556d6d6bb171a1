-- The outer joins keep one row for a table that is empty.
WITH uses (from_table, from_column, to_table, id, is_known, is_row) AS (
    SELECT 'raw_sales_order_lines', 'order_id', 'raw_sales_orders',
           order_id::VARCHAR, order_id IN (SELECT order_id FROM raw_sales_orders), is_row
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_sales_order_lines) ON true
    UNION ALL
    SELECT 'raw_sales_order_lines', 'product_id', 'raw_products',
           product_id::VARCHAR, product_id IN (SELECT product_id FROM raw_products), is_row
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_sales_order_lines) ON true
    UNION ALL
    SELECT 'raw_sales_orders', 'customer_id', 'raw_customers',
           customer_id::VARCHAR, customer_id IN (SELECT customer_id FROM raw_customers), is_row
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_sales_orders) ON true
    UNION ALL
    SELECT 'raw_sales_orders', 'employee_id', 'raw_employees',
           employee_id::VARCHAR, employee_id IN (SELECT employee_id FROM raw_employees), is_row
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_sales_orders) ON true
    UNION ALL
    SELECT 'raw_sales_orders', 'territory_id', 'raw_territories',
           territory_id::VARCHAR, territory_id IN (SELECT territory_id FROM raw_territories), is_row
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_sales_orders) ON true
    UNION ALL
    SELECT 'raw_sales_orders', 'currency_code', 'raw_currencies',
           currency_code::VARCHAR, currency_code IN (SELECT currency_code FROM raw_currencies), is_row
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_sales_orders) ON true
    UNION ALL
    SELECT 'raw_customers', 'territory_id', 'raw_territories',
           territory_id::VARCHAR, territory_id IN (SELECT territory_id FROM raw_territories), is_row
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_customers) ON true
    UNION ALL
    SELECT 'raw_customers', 'currency_code', 'raw_currencies',
           currency_code::VARCHAR, currency_code IN (SELECT currency_code FROM raw_currencies), is_row
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_customers) ON true
    UNION ALL
    SELECT 'raw_employees', 'territory_id', 'raw_territories',
           territory_id::VARCHAR, territory_id IN (SELECT territory_id FROM raw_territories), is_row
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_employees) ON true
    UNION ALL
    SELECT 'raw_products', 'category_id', 'raw_product_categories',
           category_id::VARCHAR, category_id IN (SELECT category_id FROM raw_product_categories), is_row
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_products) ON true
    UNION ALL
    SELECT 'raw_exchange_rates', 'to_currency', 'raw_currencies',
           to_currency::VARCHAR, to_currency IN (SELECT currency_code FROM raw_currencies), is_row
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM raw_exchange_rates) ON true
)
SELECT from_table, from_column, to_table,
       count(is_row) AS row_count,
       count(is_row) - count(id) AS null_rows,
       count(id) FILTER (NOT is_known) AS orphan_rows,
       count(DISTINCT id) FILTER (NOT is_known) AS orphan_values
FROM uses
GROUP BY ALL

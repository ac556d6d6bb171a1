-- Measured on the source tables, in which empty text counts as the null that it is loaded as.
WITH layout (load_order, table_name, folder) AS (
    VALUES (1, 'raw_product_categories', 'Products'),
           (2, 'raw_products', 'Products'),
           (3, 'raw_territories', 'Reference'),
           (4, 'raw_employees', 'Reference'),
           (5, 'raw_currencies', 'Reference'),
           (6, 'raw_customers', 'Customers'),
           (7, 'raw_exchange_rates', 'Reference'),
           (8, 'raw_sales_orders', 'Sales'),
           (9, 'raw_sales_order_lines', 'Sales')
),
records (table_name, record) AS (
    SELECT 'raw_product_categories', to_json(t) FROM raw_product_categories t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_territories', to_json(t) FROM raw_territories t
    UNION ALL SELECT 'raw_employees', to_json(t) FROM raw_employees t
    UNION ALL SELECT 'raw_currencies', to_json(t) FROM raw_currencies t
    UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_exchange_rates', to_json(t) FROM raw_exchange_rates t
    UNION ALL SELECT 'raw_sales_orders', to_json(t) FROM raw_sales_orders t
    UNION ALL SELECT 'raw_sales_order_lines', to_json(t) FROM raw_sales_order_lines t
),
cells AS (
    SELECT table_name, unnest(json_extract(record, '$.*')) AS cell,
           regexp_matches(unnest(json_keys(record)), '_(at|date|since)$') AS is_time
    FROM records
)
SELECT table_name, load_order::BIGINT AS load_order, folder, row_count,
       count(cells.table_name) FILTER (coalesce(cell ->> '$', '') = '') AS null_cells,
       coalesce(sum(length(cell ->> '$')) FILTER (json_type(cell) = 'VARCHAR' AND NOT is_time), 0)
           ::BIGINT AS text_chars,
       expected_rows, status
FROM layout
JOIN dq_row_counts USING (table_name)
LEFT JOIN cells USING (table_name)
GROUP BY ALL

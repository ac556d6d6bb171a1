SELECT check_name, key_value, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows
FROM (
    SELECT 'line_id' AS check_name, line_id::VARCHAR AS key_value, to_json(t) AS whole
    FROM raw_sales_order_lines t
    UNION ALL
    SELECT 'order_line', order_id || '|' || line_number, to_json(t) FROM raw_sales_order_lines t
    UNION ALL
    SELECT 'order_number', order_number, to_json(t) FROM raw_sales_orders t
    UNION ALL
    SELECT 'rate', rate_date || '|' || to_currency, to_json(t) FROM raw_exchange_rates t
    UNION ALL
    SELECT 'product_code', product_code, to_json(t) FROM raw_products t
)
WHERE key_value IS NOT NULL
GROUP BY check_name, key_value
HAVING count(*) > 1

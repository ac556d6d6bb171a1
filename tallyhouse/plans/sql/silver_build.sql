WITH measured (table_name, write_order, expected_rows, row_count, ids) AS (
    SELECT 'dim_date', 1, 1461, count(*), list(date_key) FROM dim_date
    UNION ALL
    SELECT 'dim_territory', 2, 13, count(*), list(territory_key) FROM dim_territory
    UNION ALL
    SELECT 'dim_currency', 3, 10, count(*), list(currency_key) FROM dim_currency
    UNION ALL
    SELECT 'dim_product_category', 4, 10, count(*), list(category_key) FROM dim_product_category
    UNION ALL
    SELECT 'dim_product', 5, 500, count(*), list(product_key) FROM dim_product
    UNION ALL
    SELECT 'dim_employee', 6, 28, count(*), list(employee_key) FROM dim_employee
    UNION ALL
    SELECT 'dim_customer', 7, 500, count(*), list(customer_key) FROM dim_customer
    UNION ALL
    SELECT 'fact_sales', 8, NULL, count(*), list(sales_key) FROM fact_sales
)
SELECT table_name, write_order::BIGINT AS write_order, row_count,
       coalesce(list_unique(ids), 0)::BIGINT AS distinct_keys,
       list_min(ids) AS min_key, list_max(ids) AS max_key, expected_rows::BIGINT AS expected_rows,
       CASE WHEN row_count < 0.98 * expected_rows THEN 'WARN' ELSE 'OK' END AS status
FROM measured

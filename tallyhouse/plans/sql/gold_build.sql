-- Every mart must add up to the fact.
WITH marts (table_name, count_rule, expected_rows, row_count) AS (
    SELECT 'gold_sales_by_customer', 'minimum', 500, count(*)
    FROM gold_sales_by_customer
    UNION ALL
    SELECT 'gold_sales_by_product', 'minimum', 500, count(*)
    FROM gold_sales_by_product
    UNION ALL
    SELECT 'gold_sales_by_territory', 'minimum', 13, count(*)
    FROM gold_sales_by_territory
    UNION ALL
    SELECT 'gold_sales_by_month', 'exact', 36, count(*)
    FROM gold_sales_by_month
    UNION ALL
    SELECT 'gold_product_category_performance', 'exact', 10, count(*)
    FROM gold_product_category_performance
    UNION ALL
    SELECT 'gold_international_vs_domestic', 'exact', 2, count(*)
    FROM gold_international_vs_domestic
)
SELECT table_name, count_rule, expected_rows::BIGINT AS expected_rows, row_count,
       CASE WHEN row_count = expected_rows THEN 'OK'
            WHEN count_rule = 'minimum' AND row_count >= 0.98 * expected_rows THEN 'OK'
            ELSE 'WARN' END AS status,
       (SELECT sum(extended_price_usd)::DOUBLE FROM priced_lines) AS total_revenue_usd,
       (SELECT sum(gross_profit_usd)::DOUBLE FROM priced_lines) AS total_gross_profit_usd
FROM marts

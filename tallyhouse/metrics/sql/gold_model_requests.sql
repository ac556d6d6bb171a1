SELECT mart, label, count(*) AS mart_rows,
       sum(revenue::DECIMAL(28, 2))::DOUBLE AS total_revenue_usd,
       sum(profit::DECIMAL(28, 2))::DOUBLE AS total_gross_profit_usd,
       sum(orders)::BIGINT AS total_orders
FROM (
    SELECT 'gold_sales_by_customer', customer_segment,
           total_revenue_usd, total_gross_profit_usd, total_orders
    FROM gold_sales_by_customer WHERE is_domestic
    UNION ALL
    SELECT 'gold_sales_by_product', product_name,
           total_revenue_usd, total_gross_profit_usd, total_orders
    FROM gold_sales_by_product
    UNION ALL
    SELECT 'gold_sales_by_territory', territory_name,
           total_revenue_usd, total_gross_profit_usd, total_orders
    FROM gold_sales_by_territory
    UNION ALL
    SELECT 'gold_sales_by_month', quarter_name,
           total_revenue_usd, total_gross_profit_usd, total_orders
    FROM gold_sales_by_month WHERE year = 2024
    UNION ALL
    SELECT 'gold_product_category_performance', category_name,
           total_revenue_usd, total_gross_profit_usd, total_orders
    FROM gold_product_category_performance WHERE is_capital_equip
    UNION ALL
    SELECT 'gold_international_vs_domestic', segment,
           total_revenue_usd, total_gross_profit_usd, total_orders
    FROM gold_international_vs_domestic
) AS selected (mart, label, revenue, profit, orders)
GROUP BY mart, label
QUALIFY mart <> 'gold_sales_by_product' OR row_number() OVER (
    PARTITION BY mart ORDER BY total_revenue_usd DESC NULLS LAST, label NULLS LAST
) <= 15

-- The figures that the marts share, at each mart's grain.
SELECT *,
       revenue::DOUBLE AS total_revenue_usd,
       cost::DOUBLE AS total_cost_usd,
       profit::DOUBLE AS total_gross_profit_usd,
       CASE WHEN revenue <> 0 THEN quotient(profit, revenue, 4) ELSE 0 END::DOUBLE
           AS gross_margin_pct,
       quotient(revenue, total_orders, 2)::DOUBLE AS avg_order_value_usd,
       CASE WHEN total_units_sold <> 0 THEN quotient(revenue, total_units_sold, 2) ELSE 0 END
           AS selling_price,
       r2022::DOUBLE AS revenue_2022_usd,
       r2023::DOUBLE AS revenue_2023_usd,
       r2024::DOUBLE AS revenue_2024_usd,
       quotient(r2023 - r2022, r2022, 4)::DOUBLE AS yoy_growth_2022_2023,
       quotient(r2024 - r2023, r2023, 4)::DOUBLE AS yoy_growth_2023_2024,
       quotient(revenue, sum(revenue) OVER (PARTITION BY grain), 4)::DOUBLE AS pct_of_total_revenue,
       rank() OVER (PARTITION BY grain ORDER BY revenue DESC NULLS LAST) AS revenue_rank
FROM (
    SELECT CASE WHEN grouping(customer_key) = 0 THEN 'customer'
                WHEN grouping(product_key) = 0 THEN 'product'
                WHEN grouping(territory_key) = 0 THEN 'territory'
                WHEN grouping(year) = 0 THEN 'month'
                WHEN grouping(category_key) = 0 THEN 'category'
                ELSE 'market' END AS grain,
           customer_key, product_key, territory_key, is_domestic, year, month, category_key,
           sum(extended_price_usd) AS revenue,
           sum(standard_cost_usd) AS cost,
           sum(gross_profit_usd) AS profit,
           sum(quantity)::BIGINT AS total_units_sold,
           count(*) AS total_lines,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_key) AS total_customers,
           count(DISTINCT product_key) AS product_count,
           min(full_date) AS first_order_date,
           max(full_date) AS last_order_date,
           sum(extended_price_usd) FILTER (is_domestic)::DOUBLE AS domestic_revenue_usd,
           sum(extended_price_usd) FILTER (NOT is_domestic)::DOUBLE AS international_revenue_usd,
           sum(extended_price_usd) FILTER (year = 2022) AS r2022,
           sum(extended_price_usd) FILTER (year = 2023) AS r2023,
           sum(extended_price_usd) FILTER (year = 2024) AS r2024,
           count(DISTINCT order_id) FILTER (year = 2022) AS orders_2022,
           count(DISTINCT order_id) FILTER (year = 2023) AS orders_2023,
           count(DISTINCT order_id) FILTER (year = 2024) AS orders_2024
    FROM (SELECT s.*, month, full_date FROM keyed_sales s LEFT JOIN dim_date USING (date_key))
    GROUP BY GROUPING SETS (
        customer_key, product_key, (territory_key, is_domestic), (year, month), category_key,
        is_domestic
    )
)

WITH placed AS (
    SELECT order_id, earlier.territory_id,
           earlier.territory_id IS DISTINCT FROM today.territory_id AS has_moved
    FROM raw_sales_orders
    JOIN dim_customer_history earlier USING (customer_id)
    JOIN dim_customer_history today USING (customer_id)
    WHERE earlier.valid_from::DATE <= order_date AND today.is_current
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY earlier.valid_from DESC) = 1
)
SELECT placed.territory_id, year(order_date) AS year,
       sum(extended_price_usd)::DOUBLE AS revenue_usd, count(DISTINCT order_id) AS total_orders,
       sum(extended_price_usd) FILTER (has_moved)::DOUBLE AS moved_revenue_usd
FROM priced_lines LEFT JOIN placed USING (order_id)
GROUP BY ALL

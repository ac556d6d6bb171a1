SELECT d.*, total_revenue, coalesce(total_orders, 0) AS total_orders
FROM dim_date d
LEFT JOIN (
    SELECT date_key, sum(extended_price_usd)::DOUBLE AS total_revenue,
           count(DISTINCT order_id) AS total_orders
    FROM keyed_sales
    GROUP BY date_key
) USING (date_key)

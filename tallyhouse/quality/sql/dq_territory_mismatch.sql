SELECT o.territory_id AS order_territory_id, c.territory_id AS customer_territory_id,
       count(*) AS order_count, sum(amount)::DOUBLE AS revenue_usd,
       booked.is_domestic <> home.is_domestic AS domestic_conflict
FROM raw_sales_orders o
JOIN raw_customers c USING (customer_id)
LEFT JOIN order_values USING (order_id)
LEFT JOIN dim_territory booked ON booked.territory_id = o.territory_id
LEFT JOIN dim_territory home ON home.territory_id = c.territory_id
WHERE o.territory_id <> c.territory_id
GROUP BY ALL

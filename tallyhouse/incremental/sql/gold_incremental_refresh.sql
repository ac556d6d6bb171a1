SELECT customer_id, sum(extended_price_usd)::DOUBLE AS total_revenue_usd,
       sum(gross_profit_usd)::DOUBLE AS total_gross_profit_usd,
       count(*) AS total_lines, count(DISTINCT order_id) AS total_orders,
       max(order_date) AS last_order_date, max(load_batch) AS last_batch,
       rank() OVER (ORDER BY sum(extended_price_usd) DESC NULLS LAST) AS customer_rank
FROM batched_lines
GROUP BY customer_id

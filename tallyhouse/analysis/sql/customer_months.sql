-- Revenue per customer id and month of the report years.
SELECT customer_id, date_trunc('month', order_date)::DATE AS month,
       sum(extended_price_usd) AS revenue
FROM priced_lines
WHERE customer_id IS NOT NULL AND year(order_date) BETWEEN 2022 AND 2024
GROUP BY ALL

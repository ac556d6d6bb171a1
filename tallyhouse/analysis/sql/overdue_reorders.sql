WITH bought AS (
    SELECT customer_id, product_id, order_date, sum(extended_price_usd) AS amount
    FROM priced_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
      AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
      AND year(order_date) BETWEEN 2022 AND 2024
    GROUP BY ALL
)
SELECT customer_id, product_id, count(*) AS purchases, max(order_date) AS last_purchase,
       (max(order_date) - min(order_date)) / (count(*) - 1) AS mean_gap_days,
       DATE '2024-12-31' - max(order_date) AS days_since,
       quotient(sum(amount), count(amount), 2)::DOUBLE AS mean_purchase_usd
FROM bought
GROUP BY customer_id, product_id
HAVING purchases >= 3 AND days_since > 2 * mean_gap_days

SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC, product_id) AS position,
       product_id, revenue::DOUBLE AS revenue_usd,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY customer_id), 0)::DOUBLE
           AS share_of_customer
FROM (SELECT customer_id, product_id, sum(extended_price_usd) AS revenue FROM priced_lines GROUP BY ALL)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL
QUALIFY position <= 3

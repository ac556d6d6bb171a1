SELECT product_id,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       sum(-quantity) FILTER (quantity < 0)::BIGINT AS units_returned,
       units_returned / nullif(units_sold, 0) AS return_rate,
       coalesce(-sum(extended_price_usd) FILTER (quantity < 0), 0)::DOUBLE AS refunded_usd
FROM priced_lines
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING units_returned > 0

WITH per_product AS (
    SELECT product_id,
           sum(quantity) FILTER (year(order_date) = 2023)::BIGINT AS q0,
           sum(quantity) FILTER (year(order_date) = 2024)::BIGINT AS q1,
           sum(extended_price_usd) FILTER (year(order_date) = 2023) AS r0,
           sum(extended_price_usd) FILTER (year(order_date) = 2024) AS r1
    FROM priced_lines
    WHERE year(order_date) IN (2023, 2024) AND quantity > 0
      AND product_id IS NOT NULL AND extended_price_usd IS NOT NULL
    GROUP BY ALL
)
SELECT category_id,
       coalesce(sum(r0), 0)::DOUBLE AS revenue_2023_usd,
       coalesce(sum(volume), 0)::DOUBLE AS volume_effect_usd,
       coalesce(sum(r1 - r0 - volume), 0)::DOUBLE AS price_effect_usd,
       coalesce(sum(r1) FILTER (r0 IS NULL), 0)::DOUBLE AS new_products_usd,
       coalesce(sum(-r0) FILTER (r1 IS NULL), 0)::DOUBLE AS lost_products_usd,
       coalesce(sum(r1), 0)::DOUBLE AS revenue_2024_usd
FROM (SELECT *, quotient((q1 - q0) * r0, q0, 2) AS volume FROM per_product)
LEFT JOIN raw_products USING (product_id)
GROUP BY ALL

WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id ORDER BY price) AS reached,
           count(*) OVER (PARTITION BY product_id) AS product_lines
    FROM (
        SELECT DISTINCT line_id, product_id, unit_price_usd AS price
        FROM priced_lines
        WHERE product_id IS NOT NULL AND unit_price_usd > 0
    )
),
compared AS (
    SELECT *, min(price) FILTER (2 * reached >= product_lines) OVER (PARTITION BY product_id) AS usual
    FROM counted
)
SELECT line_id, product_id, price::DOUBLE AS unit_price_usd, usual::DOUBLE AS median_price_usd,
       product_lines, CASE WHEN price > usual THEN 'high' ELSE 'low' END AS direction
FROM compared
WHERE product_lines >= 5 AND (price > 3 * usual OR 3 * price < usual)

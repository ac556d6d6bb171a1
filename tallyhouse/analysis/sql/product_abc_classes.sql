WITH ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS reached,
           sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(extended_price_usd) AS revenue FROM priced_lines GROUP BY ALL)
    WHERE product_id IS NOT NULL AND revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, position, revenue::DOUBLE AS revenue_usd,
       reached::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN reached - revenue < 0.80 * total THEN 'A'
            WHEN reached - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

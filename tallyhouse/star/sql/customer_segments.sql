WITH totals AS (
    SELECT customer_id, sum(amount) AS total
    FROM (
        SELECT customer_id, extended_price_usd AS amount FROM priced_lines
        UNION ALL
        SELECT NULL, extended_price
        FROM raw_sales_order_lines ANTI JOIN raw_sales_orders USING (order_id)
    )
    GROUP BY ALL
),
counted AS (
    SELECT *, count(total) OVER (ORDER BY total) AS reached, count(total) OVER () AS n FROM totals
),
limits AS (
    SELECT *,
           min(total) FILTER (reached * 100 >= n * 60) OVER () AS p60,
           min(total) FILTER (reached * 100 >= n * 90) OVER () AS p90
    FROM counted
)
SELECT customer_id, total::DOUBLE AS total_revenue_usd,
       p60::DOUBLE AS p60_usd, p90::DOUBLE AS p90_usd,
       CASE WHEN total >= p90 THEN 'Enterprise' WHEN total >= p60 THEN 'Mid-Market' ELSE 'SMB' END
           AS customer_segment
FROM limits

WITH yearly AS (
    SELECT customer_id, year(month) AS year, sum(revenue) AS total
    FROM customer_months WHERE revenue IS NOT NULL GROUP BY ALL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY year ORDER BY total) AS reached,
           count(*) OVER (PARTITION BY year) AS n
    FROM yearly
),
segments AS (
    SELECT customer_id, year, total,
           CASE WHEN reached * 100 >= n * 90 THEN 'Enterprise'
                WHEN reached * 100 >= n * 60 THEN 'Mid-Market' ELSE 'SMB' END AS segment
    FROM counted
)
SELECT coalesce(b.year, a.year + 1) AS to_year,
       coalesce(a.segment, 'Inactive') AS from_segment,
       coalesce(b.segment, 'Inactive') AS to_segment,
       count(*) AS customer_count,
       sum(coalesce(b.total, 0) - coalesce(a.total, 0))::DOUBLE AS revenue_change_usd
FROM segments a FULL JOIN segments b ON a.customer_id = b.customer_id AND a.year + 1 = b.year
WHERE to_year IN (2023, 2024)
GROUP BY ALL

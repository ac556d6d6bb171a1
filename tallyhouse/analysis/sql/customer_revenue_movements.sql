WITH yearly AS (
    SELECT customer_id, year(month) AS sold_in, coalesce(sum(revenue), 0) AS amount
    FROM customer_months GROUP BY 1, 2
),
dated AS (SELECT *, min(sold_in) OVER (PARTITION BY customer_id) AS first_year FROM yearly)
SELECT coalesce(b.sold_in, a.sold_in + 1) AS year,
       CASE WHEN b.customer_id IS NULL THEN 'lost'
            WHEN a.customer_id IS NULL THEN if(b.sold_in = b.first_year, 'new', 'won_back')
            WHEN b.amount > a.amount THEN 'grown'
            WHEN b.amount < a.amount THEN 'shrunk' ELSE 'level' END AS movement,
       count(*) AS customer_count,
       sum(coalesce(a.amount, 0))::DOUBLE AS prior_revenue_usd,
       sum(coalesce(b.amount, 0))::DOUBLE AS revenue_usd,
       sum(coalesce(b.amount, 0) - coalesce(a.amount, 0))::DOUBLE AS revenue_change_usd
FROM dated a FULL JOIN dated b ON a.customer_id = b.customer_id AND a.sold_in + 1 = b.sold_in
WHERE coalesce(b.sold_in, a.sold_in + 1) IN (2023, 2024)
GROUP BY 1, 2

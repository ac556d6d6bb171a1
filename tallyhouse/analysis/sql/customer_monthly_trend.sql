WITH grid AS (
    SELECT customer_id,
           unnest(generate_series(min(month), DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM customer_months
    GROUP BY customer_id
),
trend AS (
    SELECT customer_id, month, coalesce(revenue, 0) AS amount,
           sum(amount) OVER (timeline ROWS 2 PRECEDING) AS rolling,
           sum(amount) OVER (PARTITION BY customer_id, year(month) ORDER BY month) AS to_date,
           lag(amount, 12) OVER timeline AS earlier
    FROM grid LEFT JOIN customer_months USING (customer_id, month)
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY month)
)
SELECT customer_id, strftime(month, '%Y-%m') AS year_month, amount::DOUBLE AS revenue_usd,
       rolling::DOUBLE AS rolling_3m_revenue_usd, to_date::DOUBLE AS ytd_revenue_usd,
       earlier::DOUBLE AS prior_year_revenue_usd,
       quotient(amount - earlier, earlier, 4)::DOUBLE AS yoy_growth_pct
FROM trend

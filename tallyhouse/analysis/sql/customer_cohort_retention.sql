WITH cohorts AS (
    SELECT customer_id, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM customer_months
    GROUP BY customer_id
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month) AS months_since,
       cohort_size, count(*) AS active_customers, count(*) / cohort_size AS retention,
       sum(revenue)::DOUBLE AS revenue_usd
FROM customer_months JOIN cohorts USING (customer_id)
GROUP BY cohort, month, cohort_size

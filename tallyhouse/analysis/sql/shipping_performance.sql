SELECT * EXCLUDE (sorted_days),
       sorted_days[ceil(0.5 * shipped_orders)::BIGINT] AS median_days,
       sorted_days[ceil(0.9 * shipped_orders)::BIGINT] AS p90_days
FROM (
    SELECT territory_id, strftime(order_date, '%Y-%m') AS year_month,
           count(*) AS order_count, count(took) AS shipped_orders,
           count(took) FILTER (shipped_date > required_date) AS late_orders, avg(took) AS avg_days,
           list(took ORDER BY took NULLS LAST) AS sorted_days
    FROM (
        SELECT *, CASE WHEN shipped_date >= order_date THEN shipped_date - order_date END AS took
        FROM raw_sales_orders WHERE order_date IS NOT NULL
    )
    GROUP BY ALL
)

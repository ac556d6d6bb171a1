SELECT strftime(order_date, '%Y-%m') AS year_month,
       count(*) AS line_count,
       coalesce(sum(extended_price_usd), 0)::DOUBLE AS revenue_usd,
       count(*) FILTER (days_after > 0) AS late_lines,
       coalesce(sum(extended_price_usd) FILTER (days_after > 0), 0)::DOUBLE AS late_revenue_usd,
       greatest(max(days_after), 0) AS days_to_close
FROM (
    SELECT *, greatest(created_at, order_created_at)::DATE - last_day(order_date) AS days_after
    FROM priced_lines WHERE order_date IS NOT NULL
)
GROUP BY 1

WITH counted AS (
    SELECT order_date, count(order_id) AS order_count
    FROM (SELECT range::DATE AS order_date
          FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY))
    LEFT JOIN raw_sales_orders USING (order_date)
    GROUP BY order_date
)
SELECT d.order_date, d.order_count, avg(e.order_count) AS usual_orders,
       CASE WHEN 2 * d.order_count < avg(e.order_count) THEN 'LOW'
            WHEN d.order_count > 2 * avg(e.order_count) THEN 'HIGH' ELSE 'OK' END AS status
FROM counted d LEFT JOIN counted e ON d.order_date - e.order_date IN (7, 14, 21, 28)
GROUP BY d.order_date, d.order_count

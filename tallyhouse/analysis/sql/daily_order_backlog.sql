WITH grid AS (
    SELECT territory_id,
           unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
               AS backlog_date
    FROM raw_territories
),
booked AS (
    SELECT order_id, territory_id, order_date, coalesce(shipped_date, 'infinity') AS shipped, amount
    FROM raw_sales_orders LEFT JOIN order_values USING (order_id)
    WHERE lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
)
SELECT g.territory_id, backlog_date, count(order_id) AS open_orders,
       coalesce(sum(amount), 0)::DOUBLE AS backlog_usd
FROM grid g
LEFT JOIN booked b
    ON b.territory_id = g.territory_id AND order_date <= backlog_date AND shipped > backlog_date
GROUP BY ALL

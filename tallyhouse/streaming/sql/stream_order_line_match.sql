SELECT line_id, l.order_id, extended_price, o.order_id IS NOT NULL AS matched,
       customer_id, order_date, currency_code
FROM raw_sales_order_lines l
LEFT JOIN raw_sales_orders o
    ON o.order_id = l.order_id
   AND o.created_at BETWEEN l.created_at - INTERVAL 168 HOUR AND l.created_at + INTERVAL 168 HOUR

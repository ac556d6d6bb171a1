SELECT order_id, update_id, status, required_date, shipped_date, created_at AS updated_at,
       count(DISTINCT update_id) OVER same_order AS update_count,
       min(created_at) FILTER (status = 'Shipped') OVER same_order AS first_shipped_at
FROM raw_order_updates
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (same_order ORDER BY created_at DESC, update_id DESC) = 1

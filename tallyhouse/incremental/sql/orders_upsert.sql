SELECT *,
       CASE WHEN order_id NOT IN (SELECT order_id FROM raw_sales_orders) THEN 'inserted'
            WHEN update_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM (FROM raw_sales_orders UNION ALL BY NAME FROM raw_order_updates)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY created_at DESC, update_id DESC NULLS LAST
) = 1

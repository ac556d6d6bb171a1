WITH order_days AS (
    SELECT DISTINCT customer_id, order_date FROM raw_sales_orders
),
exposures AS (
    SELECT d.customer_id, d.order_date, count(order_id) AS open_orders,
           coalesce(sum(amount), 0)::DOUBLE AS exposure_usd
    FROM order_days d
    LEFT JOIN raw_sales_orders o
        ON o.customer_id = d.customer_id AND o.order_date <= d.order_date
        AND coalesce(shipped_date, 'infinity') > d.order_date
        AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
    LEFT JOIN order_values USING (order_id)
    GROUP BY ALL
),
limited AS (
    SELECT e.*, credit_limit_usd
    FROM exposures e
    JOIN (FROM raw_customers UNION ALL BY NAME FROM raw_customer_updates) v
        ON v.customer_id = e.customer_id AND v.created_at::DATE <= order_date
    QUALIFY row_number() OVER (
        PARTITION BY e.customer_id, order_date ORDER BY created_at DESC, update_id DESC NULLS LAST
    ) = 1
)
SELECT * FROM limited WHERE exposure_usd > credit_limit_usd

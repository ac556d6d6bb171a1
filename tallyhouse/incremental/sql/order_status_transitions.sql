WITH versions AS (
    SELECT order_id, created_at, status
    FROM (FROM raw_sales_orders UNION ALL BY NAME FROM raw_order_updates)
    QUALIFY row_number() OVER (
        PARTITION BY order_id, created_at ORDER BY update_id DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM versions
    WINDOW timeline AS (PARTITION BY order_id ORDER BY created_at)
    QUALIFY row_number() OVER timeline = 1 OR status IS DISTINCT FROM lag(status) OVER timeline
),
steps AS (
    SELECT status AS from_status, lead(status) OVER timeline AS to_status,
           lead(created_at::DATE) OVER timeline - created_at::DATE AS days
    FROM changes
    WINDOW timeline AS (PARTITION BY order_id ORDER BY created_at)
)
SELECT from_status, to_status, count(*) AS transitions, avg(days) AS avg_days, max(days) AS max_days
FROM steps
WHERE days IS NOT NULL
GROUP BY ALL

SELECT customer_segment, count(*) AS customer_count FROM dim_customer GROUP BY ALL

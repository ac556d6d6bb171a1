WITH versions AS (
    SELECT *, to_json((company_name, territory_id, is_active)) AS tracked
    FROM (FROM raw_customers UNION ALL BY NAME FROM raw_customer_updates)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, created_at ORDER BY update_id DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM versions
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY created_at)
)
SELECT customer_id, row_number() OVER timeline AS version_no, company_name, territory_id, is_active,
       created_at AS valid_from, lead(created_at) OVER timeline AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY created_at)

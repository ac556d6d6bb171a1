WITH newest AS (
    SELECT *,
           min(CASE WHEN update_id IS NULL THEN 0 WHEN created_at < '2024-01-01' THEN 1 ELSE 2 END)
               OVER (PARTITION BY customer_id)::BIGINT AS added_in_batch
    FROM (FROM raw_customers UNION ALL BY NAME FROM raw_customer_updates)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY created_at DESC, update_id DESC NULLS LAST
    ) = 1
)
SELECT row_number() OVER (ORDER BY added_in_batch, customer_id) AS customer_key,
       customer_id, company_name, concat_ws(' ', contact_first, contact_last) AS contact_name,
       concat_ws(', ', address_line1, city, state_province, postal_code, country_code)
           AS full_address,
       country_code, territory_key, is_domestic, is_active, created_at AS version_at, added_in_batch
FROM newest LEFT JOIN dim_territory USING (territory_id)

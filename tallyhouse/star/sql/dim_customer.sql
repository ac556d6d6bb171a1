SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
       customer_id, company_name, concat_ws(' ', contact_first, contact_last) AS contact_name,
       contact_email, phone,
       concat_ws(', ', address_line1, city, state_province, postal_code, country_code)
           AS full_address,
       city, state_province, postal_code, country_code, country_name, territory_key, is_domestic,
       customer_segment, is_active, customer_since
FROM raw_customers
LEFT JOIN dim_territory USING (territory_id)
LEFT JOIN customer_segments USING (customer_id)

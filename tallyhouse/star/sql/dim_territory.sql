SELECT row_number() OVER (ORDER BY territory_id) AS territory_key,
       territory_id, territory_name, territory_type, region_code,
       territory_type = 'Domestic' AS is_domestic, manager_name
FROM raw_territories

SELECT row_number() OVER (ORDER BY employee_id) AS employee_key,
       employee_id, concat_ws(' ', first_name, last_name) AS full_name, email, territory_key,
       hire_date, quotient(DATE '2025-01-01' - hire_date, 365.25, 2)::DOUBLE AS tenure_years,
       is_active
FROM raw_employees
LEFT JOIN dim_territory USING (territory_id)

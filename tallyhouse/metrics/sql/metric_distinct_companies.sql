SELECT DISTINCT company_name FROM raw_customers

SELECT fk_column, fact_rows - filled AS null_count, fact_rows,
       CASE WHEN filled = fact_rows THEN 'OK' ELSE 'WARN' END AS status
FROM (SELECT count(*) AS fact_rows, count(COLUMNS('_key$')) FROM keyed_sales)
UNPIVOT (filled FOR fk_column IN (
    date_key, customer_key, product_key, employee_key, territory_key, currency_key
))

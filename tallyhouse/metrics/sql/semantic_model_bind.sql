WITH links (from_table, from_column, to_table) AS (
    VALUES ('fact_sales', 'date_key', 'dim_date'),
           ('fact_sales', 'shipped_date_key', 'dim_date'),
           ('fact_sales', 'customer_key', 'dim_customer'),
           ('fact_sales', 'product_key', 'dim_product'),
           ('fact_sales', 'employee_key', 'dim_employee'),
           ('fact_sales', 'territory_key', 'dim_territory'),
           ('fact_sales', 'currency_key', 'dim_currency'),
           ('dim_product', 'category_key', 'dim_product_category')
),
uses AS (
    SELECT from_column, id
    FROM keyed_sales UNPIVOT INCLUDE NULLS (id FOR from_column IN (
        date_key, shipped_date_key, customer_key, product_key, employee_key, territory_key,
        currency_key
    ))
    UNION ALL SELECT 'category_key', category_key FROM dim_product
),
members (to_table, id) AS (
    SELECT 'dim_date', date_key FROM dim_date
    UNION ALL SELECT 'dim_customer', customer_key FROM dim_customer
    UNION ALL SELECT 'dim_product', product_key FROM dim_product
    UNION ALL SELECT 'dim_employee', employee_key FROM dim_employee
    UNION ALL SELECT 'dim_territory', territory_key FROM dim_territory
    UNION ALL SELECT 'dim_currency', currency_key FROM dim_currency
    UNION ALL SELECT 'dim_product_category', category_key FROM dim_product_category
),
targets AS (SELECT from_column, id FROM links JOIN members USING (to_table))
SELECT *, from_column <> 'shipped_date_key' AS is_active,
       (SELECT count(*) FROM uses u SEMI JOIN targets USING (from_column, id)
        WHERE u.from_column = links.from_column) AS matched_rows,
       (SELECT count(*) FROM uses u ANTI JOIN targets USING (from_column, id)
        WHERE u.from_column = links.from_column) AS blank_rows,
       (SELECT count(*) FROM targets t ANTI JOIN uses USING (from_column, id)
        WHERE t.from_column = links.from_column) AS unused_members
FROM links

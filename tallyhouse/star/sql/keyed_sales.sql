-- The fact's rows with exact amounts.
SELECT row_number() OVER (ORDER BY order_id, line_number, line_id) AS sales_key,
       order_id, line_id, order_number, line_number::BIGINT AS line_number,
       ordered.date_key, shipped.date_key AS shipped_date_key,
       customer_key, product_key, category_key, employee_key, t.territory_key, currency_key,
       quantity::BIGINT AS quantity, unit_price AS unit_price_local, discount_pct,
       extended_price AS extended_price_local, unit_price_usd, extended_price_usd,
       s.standard_cost_usd, gross_profit_usd, s.gross_margin_pct, c.is_domestic,
       status AS order_status, year(order_date) AS year
FROM priced_lines s
LEFT JOIN dim_date ordered ON ordered.full_date = s.order_date
LEFT JOIN dim_date shipped ON shipped.full_date = s.shipped_date
LEFT JOIN dim_customer c USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_employee USING (employee_id)
LEFT JOIN dim_territory t USING (territory_id)
LEFT JOIN dim_currency USING (currency_code)

-- The fact's exact amounts beside the attributes that the report groups by.
SELECT order_id, quantity, extended_price_local, extended_price_usd, s.standard_cost_usd,
       gross_profit_usd, ordered.year, ordered.year_month,
       shipped.year AS shipped_year, shipped.year_month AS shipped_month,
       shipped.quarter_name AS shipped_quarter,
       company_name, country_name, customer_segment, c.is_domestic, product_name,
       k.category_name, k.is_capital_equip, employee_id, full_name, territory_name,
       currency_code, currency_name
FROM keyed_sales s
LEFT JOIN dim_date ordered ON ordered.date_key = s.date_key
LEFT JOIN dim_date shipped ON shipped.date_key = s.shipped_date_key
LEFT JOIN dim_customer c USING (customer_key)
LEFT JOIN dim_product p USING (product_key)
LEFT JOIN dim_product_category k ON k.category_key = p.category_key
LEFT JOIN dim_employee USING (employee_key)
LEFT JOIN dim_territory t ON t.territory_key = s.territory_key
LEFT JOIN dim_currency USING (currency_key)

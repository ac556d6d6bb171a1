SELECT f.*, quarter, month, year_month, quarter_name,
       customer_id, company_name, country_code, customer_segment,
       product_id, product_code, product_name, list_price_usd,
       k.category_id, k.category_name, k.is_capital_equip,
       territory_id, territory_name, territory_type, region_code
FROM fact_sales f
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_product_category k ON k.category_key = f.category_key
LEFT JOIN dim_territory t ON t.territory_key = f.territory_key

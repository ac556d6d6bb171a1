SELECT row_number() OVER (ORDER BY product_id) AS product_key,
       product_id, category_key, category_id, category_name, product_code, product_name,
       description,
       p.list_price_usd::DOUBLE AS list_price_usd,
       p.standard_cost_usd::DOUBLE AS standard_cost_usd,
       quotient(p.list_price_usd - p.standard_cost_usd, p.list_price_usd, 4)::DOUBLE
           AS gross_margin_pct,
       weight_kg, lead_time_days::BIGINT AS lead_time_days, is_capital_equip, is_active
FROM raw_products p
LEFT JOIN dim_product_category USING (category_id)

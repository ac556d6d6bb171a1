SELECT row_number() OVER (ORDER BY category_id) AS category_key,
       category_id, category_name, category_desc, is_capital_equip
FROM raw_product_categories

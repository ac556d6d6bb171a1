SELECT category_key, category_id, category_name, is_capital_equip, product_count,
       total_revenue_usd, total_units_sold, total_gross_profit_usd, gross_margin_pct,
       selling_price::DOUBLE AS avg_selling_price_usd, total_orders, pct_of_total_revenue,
       revenue_2022_usd, revenue_2023_usd, revenue_2024_usd,
       yoy_growth_2022_2023, yoy_growth_2023_2024, revenue_rank AS category_rank
FROM mart_totals
LEFT JOIN dim_product_category USING (category_key)
WHERE grain = 'category'

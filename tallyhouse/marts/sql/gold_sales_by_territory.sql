SELECT territory_key, territory_id, territory_name, territory_type, m.is_domestic, region_code,
       total_revenue_usd, total_gross_profit_usd, gross_margin_pct, total_orders, total_customers,
       avg_order_value_usd, revenue_2022_usd, revenue_2023_usd, revenue_2024_usd,
       yoy_growth_2022_2023, yoy_growth_2023_2024, pct_of_total_revenue
FROM mart_totals m
LEFT JOIN dim_territory USING (territory_key)
WHERE grain = 'territory'

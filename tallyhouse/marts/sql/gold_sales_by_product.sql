SELECT product_key, product_id, product_code, product_name, p.category_key, category_name,
       is_capital_equip, list_price_usd, total_revenue_usd, total_cost_usd, total_gross_profit_usd,
       m.gross_margin_pct, total_units_sold, total_orders,
       selling_price::DOUBLE AS avg_selling_price_usd,
       CASE WHEN list_price_usd <> 0 THEN quotient(selling_price, list_price_usd, 4)
            ELSE 0 END::DOUBLE AS price_to_list_ratio,
       revenue_2022_usd, revenue_2023_usd, revenue_2024_usd, revenue_rank AS product_rank
FROM mart_totals m
LEFT JOIN dim_product p USING (product_key)
WHERE grain = 'product'

SELECT product_name, category_name,
       sum(quantity)::BIGINT AS total_units_sold,
       sum(extended_price_usd)::DOUBLE AS total_revenue,
       sum(gross_profit_usd)::DOUBLE / nullif(total_revenue, 0) AS gross_margin_pct
FROM modelled_sales
GROUP BY product_name, category_name

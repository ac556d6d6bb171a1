SELECT employee_id, full_name, year,
       sum(extended_price_usd)::DOUBLE AS total_revenue,
       sum(standard_cost_usd)::DOUBLE AS total_cost,
       sum(gross_profit_usd)::DOUBLE AS gross_profit,
       gross_profit / nullif(total_revenue, 0) AS gross_margin_pct,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_units_sold,
       total_revenue / nullif(total_orders, 0) AS avg_order_value
FROM modelled_sales
GROUP BY employee_id, full_name, year

SELECT customer_key, customer_id, company_name, country_code, c.is_domestic, customer_segment,
       total_revenue_usd, total_cost_usd, total_gross_profit_usd, gross_margin_pct,
       total_orders, total_lines, avg_order_value_usd,
       quotient(total_lines, total_orders, 2)::DOUBLE AS avg_lines_per_order,
       first_order_date, last_order_date,
       quotient(DATE '2025-01-01' - first_order_date, 365.25, 2)::DOUBLE AS years_as_customer,
       revenue_2022_usd, revenue_2023_usd, revenue_2024_usd, orders_2022, orders_2023, orders_2024,
       revenue_rank AS customer_rank
FROM mart_totals
LEFT JOIN dim_customer c USING (customer_key)
WHERE grain = 'customer'

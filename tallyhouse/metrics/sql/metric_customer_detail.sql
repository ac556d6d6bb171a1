SELECT company_name, customer_segment, country_name,
       sum(extended_price_usd)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS total_orders
FROM modelled_sales
GROUP BY company_name, customer_segment, country_name

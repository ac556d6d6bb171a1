SELECT currency_code, currency_name, year,
       sum(extended_price_local)::DOUBLE AS extended_price_local,
       sum(extended_price_usd)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS total_orders
FROM modelled_sales
GROUP BY currency_code, currency_name, year

SELECT country_name, sum(extended_price_usd)::DOUBLE AS total_revenue
FROM modelled_sales
GROUP BY country_name

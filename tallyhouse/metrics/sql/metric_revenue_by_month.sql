SELECT year_month, sum(extended_price_usd)::DOUBLE AS total_revenue
FROM modelled_sales
GROUP BY year_month

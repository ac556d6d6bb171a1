SELECT customer_segment, sum(extended_price_usd)::DOUBLE AS total_revenue
FROM modelled_sales
GROUP BY customer_segment

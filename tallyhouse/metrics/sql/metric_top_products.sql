SELECT row_number() OVER (ORDER BY sum(extended_price_usd) DESC NULLS LAST, product_name NULLS LAST)
           AS position,
       product_name, sum(extended_price_usd)::DOUBLE AS total_revenue
FROM modelled_sales
GROUP BY product_name
QUALIFY position <= 15

SELECT order_date, territory_id, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(extended_price_usd)::DOUBLE AS revenue_usd,
       sum(gross_profit_usd)::DOUBLE AS gross_profit_usd
FROM priced_lines
GROUP BY ALL

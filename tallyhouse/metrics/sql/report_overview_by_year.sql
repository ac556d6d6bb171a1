WITH dated AS (SELECT * FROM modelled_sales WHERE year IS NOT NULL),
cards AS (
    SELECT year, sum(extended_price_usd)::DOUBLE AS revenue, sum(gross_profit_usd)::DOUBLE AS profit,
           nullif(count(DISTINCT order_id), 0) AS orders
    FROM (SELECT DISTINCT year FROM dim_date) LEFT JOIN dated USING (year)
    GROUP BY year
)
SELECT year, 'card' AS visual,
       unnest(['Total Revenue', 'Gross Profit', 'Total Orders', 'Gross Margin %']) AS label,
       unnest([revenue, profit, orders, profit / nullif(revenue, 0)]) AS measure_value
FROM cards
UNION ALL
SELECT year, 'month', year_month, sum(extended_price_usd)::DOUBLE FROM dated GROUP BY ALL
UNION ALL
SELECT year, 'territory', territory_name, sum(extended_price_usd)::DOUBLE FROM dated GROUP BY ALL
UNION ALL
SELECT year, 'segment', customer_segment, sum(extended_price_usd)::DOUBLE FROM dated GROUP BY ALL

WITH catalogue AS (
    SELECT category_name, sum(list_price_usd::DECIMAL(18, 2))::DOUBLE AS list_price_usd,
           sum(standard_cost_usd::DECIMAL(18, 2))::DOUBLE AS standard_cost_usd,
           sum(weight_kg) AS weight_kg
    FROM dim_product GROUP BY ALL
),
sold AS (
    SELECT category_name, sum(extended_price_usd)::DOUBLE AS total_revenue,
           sum(standard_cost_usd)::DOUBLE AS total_cost
    FROM modelled_sales WHERE year = 2024 GROUP BY ALL
)
SELECT coalesce(c.category_name, s.category_name) AS category_name,
       list_price_usd, standard_cost_usd, weight_kg, total_revenue, total_cost
FROM catalogue c FULL JOIN sold s ON c.category_name IS NOT DISTINCT FROM s.category_name

WITH countries AS (
    SELECT s.is_domestic, country_code, sum(extended_price_usd) AS revenue
    FROM keyed_sales s LEFT JOIN dim_customer USING (customer_key)
    GROUP BY ALL
),
leaders AS (
    SELECT is_domestic,
           first(country_code ORDER BY revenue DESC NULLS LAST, country_code NULLS LAST)
               AS top_country_by_revenue
    FROM countries
    GROUP BY ALL
)
SELECT CASE WHEN is_domestic THEN 'Domestic' ELSE 'International' END AS segment,
       total_revenue_usd, total_gross_profit_usd, gross_margin_pct, total_orders, total_customers,
       avg_order_value_usd, pct_of_total_revenue,
       revenue_2022_usd, revenue_2023_usd, revenue_2024_usd,
       yoy_growth_2022_2023, yoy_growth_2023_2024, top_country_by_revenue
FROM mart_totals
LEFT JOIN leaders USING (is_domestic)
WHERE grain = 'market'

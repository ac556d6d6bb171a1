SELECT year_month,
       CASE WHEN mart.year_month IS NULL THEN 'missing'
            WHEN expected.year_month IS NULL THEN 'unexpected'
            ELSE 'present' END AS coverage,
       total_revenue_usd, yoy_growth_pct
FROM (SELECT DISTINCT year_month FROM dim_date WHERE year <= 2024) expected
FULL JOIN (SELECT * FROM gold_sales_by_month WHERE year_month IS NOT NULL) mart USING (year_month)

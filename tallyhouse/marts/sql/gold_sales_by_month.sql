SELECT year_month, year, month, month_name, quarter, quarter_name,
       year AS fiscal_year, quarter AS fiscal_quarter, month AS fiscal_month,
       total_revenue_usd, total_cost_usd, total_gross_profit_usd, gross_margin_pct,
       total_orders, total_lines, total_units_sold, avg_order_value_usd,
       domestic_revenue_usd, international_revenue_usd,
       earlier::DOUBLE AS prior_year_revenue_usd,
       quotient(revenue - earlier, earlier, 4)::DOUBLE AS yoy_growth_pct,
       rolling::DOUBLE AS rolling_3m_revenue_usd
FROM (
    SELECT *, lag(revenue, 12) OVER timeline AS earlier,
           sum(revenue) OVER (timeline ROWS 2 PRECEDING) AS rolling
    FROM mart_totals
    WHERE grain = 'month'
    WINDOW timeline AS (ORDER BY year NULLS FIRST, month NULLS FIRST)
)
LEFT JOIN (SELECT * FROM dim_date WHERE day_of_month = 1) USING (year, month)

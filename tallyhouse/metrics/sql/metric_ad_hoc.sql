-- The request that the entry point answers by default.
SELECT row_number() OVER (
           ORDER BY total_revenue DESC NULLS LAST, quarter_name NULLS LAST, country_name NULLS LAST,
                    category_name NULLS LAST
       ) AS position, *
FROM (
    SELECT shipped_quarter AS quarter_name, country_name, category_name,
           sum(extended_price_usd)::DOUBLE AS total_revenue,
           count(DISTINCT order_id) AS total_orders,
           sum(gross_profit_usd)::DOUBLE / nullif(total_revenue, 0) AS gross_margin_pct
    FROM modelled_sales
    WHERE shipped_year IN (2023, 2024) AND NOT is_domestic
    GROUP BY shipped_quarter, country_name, category_name
)
QUALIFY position <= 25

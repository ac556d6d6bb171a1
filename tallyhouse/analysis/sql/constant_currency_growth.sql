WITH yearly AS (
    SELECT territory_id, year(order_date) AS year, sum(extended_price_usd) AS revenue,
           sum(CASE WHEN day_rate IS NULL OR r.fx_rate IS NULL THEN extended_price_usd
                    ELSE quotient(extended_price, r.fx_rate, 2) END) AS restated
    FROM priced_lines s
    LEFT JOIN usable_rates r
        ON r.currency_code = s.currency_code AND r.rate_date = s.order_date - INTERVAL 1 YEAR
    WHERE extended_price_usd IS NOT NULL
    GROUP BY ALL
)
SELECT b.territory_id, b.year, b.revenue::DOUBLE AS revenue_usd,
       a.revenue::DOUBLE AS prior_revenue_usd, b.restated::DOUBLE AS constant_revenue_usd,
       (b.revenue - b.restated)::DOUBLE AS fx_effect_usd,
       quotient(b.revenue - a.revenue, a.revenue, 4)::DOUBLE AS reported_growth,
       quotient(b.restated - a.revenue, a.revenue, 4)::DOUBLE AS constant_growth
FROM yearly b
LEFT JOIN yearly a ON a.territory_id IS NOT DISTINCT FROM b.territory_id AND a.year = b.year - 1
WHERE b.year IN (2023, 2024)

-- Every line that has an order, with its header and its exact USD amounts.
SELECT *,
       extended_price_usd - standard_cost_usd AS gross_profit_usd,
       CASE WHEN extended_price_usd <> 0
            THEN quotient(extended_price_usd - standard_cost_usd, extended_price_usd, 4)
            ELSE 0 END AS gross_margin_pct
FROM (
    SELECT *,
           quotient(unit_price, fx_rate, 2)::DECIMAL(18, 2) AS unit_price_usd,
           quotient(extended_price, fx_rate, 2)::DECIMAL(18, 2) AS extended_price_usd,
           unit_cost_usd * quantity AS standard_cost_usd
    FROM (
        SELECT l.*, o.* EXCLUDE (order_id, created_at), o.created_at AS order_created_at,
               r.fx_rate AS day_rate, coalesce(r.fx_rate, 1) AS fx_rate,
               coalesce(r.first_fx_rate, 1) AS first_fx_rate
        FROM raw_sales_order_lines l
        JOIN raw_sales_orders o USING (order_id)
        LEFT JOIN usable_rates r ON r.currency_code = o.currency_code AND r.rate_date = o.order_date
    )
)

WITH rated AS (
    SELECT order_id, o.currency_code, order_date, max(rate_date) AS rate_date,
           arg_max(fx_rate, rate_date) AS rate
    FROM raw_sales_orders o
    LEFT JOIN usable_rates r ON r.currency_code = o.currency_code AND r.rate_date <= o.order_date
    WHERE o.currency_code <> 'USD'
    GROUP BY ALL
)
SELECT order_id, currency_code, order_date, rate_date, rate::DOUBLE AS fx_rate,
       order_date - rate_date AS rate_age_days, sum(extended_price)::DOUBLE AS amount_local,
       sum(quotient(extended_price, rate, 2))::DOUBLE AS amount_usd
FROM rated LEFT JOIN raw_sales_order_lines USING (order_id)
GROUP BY ALL

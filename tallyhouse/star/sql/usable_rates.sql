-- The last and the first published positive rate of each foreign currency and day.
SELECT to_currency AS currency_code, rate_date,
       arg_max(exchange_rate, rate_id) AS fx_rate,
       arg_min(exchange_rate, rate_id) AS first_fx_rate
FROM raw_exchange_rates
WHERE exchange_rate > 0 AND to_currency <> 'USD' AND rate_date IS NOT NULL
GROUP BY ALL

SELECT currency_code, order_date,
       CASE WHEN currency_code IS NULL THEN 'no_currency'
            WHEN order_date IS NULL THEN 'no_date'
            WHEN EXISTS (
                SELECT * FROM raw_exchange_rates
                WHERE to_currency = currency_code AND rate_date = order_date
            ) THEN 'bad_rate'
            ELSE 'no_rate' END AS reason,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(extended_price)::DOUBLE AS unconverted_amount
FROM priced_lines
WHERE currency_code IS DISTINCT FROM 'USD' AND day_rate IS NULL
GROUP BY currency_code, order_date

SELECT year(order_date) AS year,
       sum(amount)::DOUBLE AS reported_usd,
       sum(if(kind = 'copies', amount, 0))::DOUBLE AS copies_usd,
       sum(if(kind = 'cancelled', amount, 0))::DOUBLE AS cancelled_usd,
       sum(if(kind = 'unconverted', amount, 0))::DOUBLE AS unconverted_usd,
       sum(if(kind = 'sound', amount, 0))::DOUBLE AS sound_usd
FROM (
    SELECT order_date, extended_price_usd AS amount,
           CASE WHEN row_number() OVER (PARTITION BY line_id) > 1 THEN 'copies'
                WHEN lower(trim(status, ' ')) = 'cancelled' THEN 'cancelled'
                WHEN currency_code IS DISTINCT FROM 'USD' AND day_rate IS NULL THEN 'unconverted'
                ELSE 'sound' END AS kind
    FROM priced_lines
    WHERE extended_price_usd IS NOT NULL
)
GROUP BY year

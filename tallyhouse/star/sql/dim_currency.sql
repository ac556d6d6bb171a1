SELECT row_number() OVER (ORDER BY currency_code) AS currency_key,
       currency_code, currency_name, currency_symbol, is_base_currency,
       decimal_places::BIGINT AS decimal_places
FROM raw_currencies

SELECT row_number() OVER (ORDER BY load_batch, order_id, line_number, line_id) AS sales_key,
       line_id, order_id, line_number::BIGINT AS line_number, year(order_date) AS year,
       extended_price_usd::DOUBLE AS extended_price_usd,
       gross_profit_usd::DOUBLE AS gross_profit_usd,
       load_batch, load_batch > line_batch AS waited
FROM batched_lines

SELECT line_id, order_id, customer_id, territory_id, product_id, order_date, currency_code,
       quantity::BIGINT AS quantity,
       fx_rate::DOUBLE AS fx_rate,
       unit_price_usd::DOUBLE AS unit_price_usd,
       extended_price_usd::DOUBLE AS extended_price_usd,
       standard_cost_usd::DOUBLE AS standard_cost_usd,
       gross_profit_usd::DOUBLE AS gross_profit_usd,
       gross_margin_pct::DOUBLE AS gross_margin_pct
FROM priced_lines

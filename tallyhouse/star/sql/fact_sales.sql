SELECT * REPLACE (
    unit_price_local::DOUBLE AS unit_price_local,
    discount_pct::DOUBLE AS discount_pct,
    extended_price_local::DOUBLE AS extended_price_local,
    unit_price_usd::DOUBLE AS unit_price_usd,
    extended_price_usd::DOUBLE AS extended_price_usd,
    standard_cost_usd::DOUBLE AS standard_cost_usd,
    gross_profit_usd::DOUBLE AS gross_profit_usd,
    gross_margin_pct::DOUBLE AS gross_margin_pct
)
FROM keyed_sales

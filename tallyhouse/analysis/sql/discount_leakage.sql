SELECT employee_id, year(order_date) AS year, count(*) AS line_count,
       sum(extended_price_usd)::DOUBLE AS revenue_usd,
       sum(discount)::DOUBLE AS discount_usd,
       discount_usd / nullif(sum(extended_price_usd) + sum(discount), 0)::DOUBLE AS discount_rate,
       count(*) FILTER (gross_profit_usd < 0) AS below_cost_lines,
       coalesce(-sum(gross_profit_usd) FILTER (gross_profit_usd < 0), 0)::DOUBLE
           AS below_cost_loss_usd
FROM (
    SELECT *, quotient(quantity * unit_price - extended_price, fx_rate, 2) AS discount
    FROM priced_lines
)
WHERE quantity > 0 AND discount IS NOT NULL
GROUP BY employee_id, year

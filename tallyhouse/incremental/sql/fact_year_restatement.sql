SELECT year, count(*) AS line_count,
       count(*) FILTER (booked IS DISTINCT FROM restated) AS restated_lines,
       sum(booked)::DOUBLE AS revenue_before_usd, sum(restated)::DOUBLE AS revenue_after_usd
FROM (
    SELECT year(order_date) AS year, quotient(extended_price, first_fx_rate, 2) AS booked,
           CASE WHEN year = 2024 THEN extended_price_usd ELSE booked END AS restated
    FROM priced_lines
)
GROUP BY year

SELECT count(gross_margin_pct) AS value_count,
       min(gross_margin_pct) AS min_margin,
       quantile_disc(gross_margin_pct, 0.25) AS p25,
       quantile_disc(gross_margin_pct, 0.5) AS p50,
       quantile_disc(gross_margin_pct, 0.75) AS p75,
       max(gross_margin_pct) AS max_margin
FROM sales_lines_usd

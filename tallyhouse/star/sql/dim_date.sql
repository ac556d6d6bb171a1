SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS full_date,
       year(d) AS year, quarter(d) AS quarter, month(d) AS month,
       strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_name_short,
       week(d) AS week_of_year, dayofweek(d) AS day_of_week, strftime(d, '%A') AS day_name,
       day(d) AS day_of_month, dayofyear(d) AS day_of_year,
       isodow(d) > 5 AS is_weekend, isodow(d) <= 5 AS is_weekday,
       year(d) AS fiscal_year, quarter(d) AS fiscal_quarter, month(d) AS fiscal_month,
       format('FY{}-Q{}', year(d), quarter(d)) AS fiscal_period_name,
       format('Q{} {}', quarter(d), year(d)) AS quarter_name,
       strftime(d, '%Y-%m') AS year_month
FROM generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days (d)

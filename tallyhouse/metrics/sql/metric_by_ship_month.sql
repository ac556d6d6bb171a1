WITH booked AS (
    SELECT year_month, sum(extended_price_usd) AS revenue, count(DISTINCT order_id) AS orders
    FROM modelled_sales GROUP BY ALL
),
shipped AS (
    SELECT shipped_month, sum(extended_price_usd) AS revenue, count(DISTINCT order_id) AS orders
    FROM modelled_sales GROUP BY ALL
)
SELECT coalesce(year_month, shipped_month) AS year_month,
       booked.revenue::DOUBLE AS booked_revenue, coalesce(booked.orders, 0) AS booked_orders,
       shipped.revenue::DOUBLE AS shipped_revenue, coalesce(shipped.orders, 0) AS shipped_orders
FROM booked
FULL JOIN shipped ON year_month IS NOT DISTINCT FROM shipped_month

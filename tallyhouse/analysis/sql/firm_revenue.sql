SELECT group_id, count(*) AS accounts, count(orders) AS buying_accounts,
       coalesce(sum(orders), 0)::BIGINT AS total_orders, sum(revenue)::DOUBLE AS revenue_usd,
       max(revenue)::DOUBLE / nullif(revenue_usd, 0) AS largest_account_share
FROM customer_duplicate_groups
LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS orders, sum(extended_price_usd) AS revenue
    FROM priced_lines GROUP BY ALL
) USING (customer_id)
GROUP BY group_id

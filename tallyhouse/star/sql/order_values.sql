-- The exact USD value of every order that has lines.
SELECT order_id, sum(extended_price_usd) AS amount FROM priced_lines GROUP BY order_id

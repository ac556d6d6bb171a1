SELECT line_id, order_id, count(*) AS copies, no_order, no_product, missing_amount, wrong_total
FROM (
    SELECT line_id, order_id,
           order_id NOT IN (SELECT order_id FROM raw_sales_orders) AS no_order,
           (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE AS no_product,
           quantity + unit_price + extended_price + unit_cost_usd IS NULL AS missing_amount,
           (abs(extended_price
                - quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_pct, 0))
            ) > 0.01) IS TRUE AS wrong_total
    FROM raw_sales_order_lines
)
WHERE no_order OR no_product OR missing_amount OR wrong_total
GROUP BY ALL

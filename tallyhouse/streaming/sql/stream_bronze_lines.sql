SELECT DISTINCT * FROM raw_sales_order_lines

WITH members AS (
    SELECT DISTINCT order_id, product_id FROM raw_sales_order_lines WHERE product_id IS NOT NULL
),
singles AS (
    SELECT order_id, product_id,
           count(*) OVER (PARTITION BY product_id) AS n,
           (SELECT count(DISTINCT order_id) FROM members) AS baskets
    FROM members QUALIFY n >= 10
),
pairs AS (
    SELECT order_id, [a.product_id, b.product_id] AS items, b.baskets,
           a.n / b.baskets * (b.n / b.baskets) AS by_chance
    FROM singles a JOIN singles b USING (order_id) WHERE b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 10
),
triples AS (
    SELECT order_id, a.items || [product_id] AS items, b.baskets,
           a.by_chance * (n / b.baskets) AS by_chance
    FROM pairs a JOIN singles b USING (order_id) WHERE product_id > a.items[-1]
    QUALIFY count(*) OVER (PARTITION BY a.items, product_id) >= 10
),
quadruples AS (
    SELECT order_id, a.items || [product_id] AS items, b.baskets,
           a.by_chance * (n / b.baskets) AS by_chance
    FROM triples a JOIN singles b USING (order_id) WHERE product_id > a.items[-1]
    QUALIFY count(*) OVER (PARTITION BY a.items, product_id) >= 10
)
SELECT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
       len(items) AS bundle_size, count(*) AS order_count, count(*) / baskets AS support,
       count(*) / baskets / by_chance AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY items, baskets, by_chance

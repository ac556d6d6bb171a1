WITH RECURSIVE contacts AS (
    SELECT customer_id,
           translate(trim(contact_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM raw_customers WHERE contains(contact_email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM raw_customers WHERE length(digits) >= 7
),
reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM raw_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN contacts a ON a.customer_id = r.other JOIN contacts b USING (contact)
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL

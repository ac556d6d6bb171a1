-- Priced lines with the batch in which each arrived and the one in which it was complete.
SELECT *,
       1 + (created_at >= '2024-07-01')::BIGINT + (created_at >= '2024-10-01')::BIGINT AS line_batch,
       1 + (complete_at >= '2024-07-01')::BIGINT + (complete_at >= '2024-10-01')::BIGINT
           AS load_batch
FROM (SELECT *, greatest(created_at, order_created_at) AS complete_at FROM priced_lines)

-- Sold lines by day and batch, with the batch's origin and load time.
SELECT s.*, source_name, s3_prefix, loaded_at,
    m.batch_id IS NOT NULL AND loaded_at IS NOT NULL AS traceable
FROM (SELECT order_day, batch_id, count(*) AS line_count, sum(quantity)::BIGINT AS units,
        sum(subtotal) AS revenue
    FROM sold_lines GROUP BY ALL) s
LEFT JOIN manifests m ON m.batch_id = s.batch_id
LEFT JOIN loaded l ON l.batch_id = s.batch_id AND l.entity = 'order_items'

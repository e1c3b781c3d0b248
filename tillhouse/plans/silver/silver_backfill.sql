-- Silver orders, where within the replayed range only loaded batches compete.
SELECT order_id, order_date, order_customer_id, order_status, batch_id, ingest_date
FROM typed_orders
WHERE NOT (unreadable OR incomplete) AND (
    ingest_date NOT BETWEEN '2025-10-01' AND '2026-03-15'
    OR batch_id IN (SELECT batch_id FROM loaded WHERE entity = 'orders'))
QUALIFY 1 = row_number() OVER (PARTITION BY order_id, ingest_date
    ORDER BY arrived_at DESC NULLS FIRST, batch_id DESC,
        order_date DESC, order_customer_id DESC, order_status DESC)

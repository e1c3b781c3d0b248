-- The current items, with the batch that owned each after the first load.
SELECT * EXCLUDE (ingest_date, arrived_at, unreadable, incomplete)
FROM current_items
LEFT JOIN (
    SELECT order_item_id, arg_max(batch_id, ingest_date) AS batch_after_failure
    FROM clean_items WHERE ingest_date <= '2026-03-24' GROUP BY ALL) USING (order_item_id)

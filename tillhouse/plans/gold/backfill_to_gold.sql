-- The batch that owns each key in gold before and after the replay.
WITH sent AS (
    SELECT 'orders' AS entity, order_id AS row_key, * FROM typed_orders
    UNION ALL BY NAME SELECT 'order_items' AS entity, order_item_id AS row_key, * FROM typed_items
),
withdrawn AS (
    SELECT entity, batch_id FROM sent JOIN manifests USING (entity, batch_id)
    GROUP BY ALL HAVING count(*) <> min(row_count)
),
-- Silver as it was, and as the replay would make it.
silver AS (
    SELECT * FROM (
        SELECT false AS replayed, * FROM sent SEMI JOIN loaded USING (entity, batch_id)
        UNION ALL SELECT true, * FROM sent ANTI JOIN withdrawn USING (entity, batch_id))
    WHERE NOT (unreadable OR incomplete)
    QUALIFY 1 = row_number() OVER (PARTITION BY replayed, entity, row_key, ingest_date
        ORDER BY arrived_at DESC NULLS FIRST, batch_id DESC, order_date DESC, order_customer_id DESC)
),
blocked AS (
    SELECT DISTINCT replayed, ingest_date FROM silver o
    WHERE entity = 'orders' AND (order_date::DATE < ingest_date - 7 OR NOT EXISTS (
        SELECT 1 FROM clean_customers c
        WHERE customer_id = order_customer_id AND c.ingest_date <= o.ingest_date))
),
usable AS (
    SELECT *, replayed = (ingest_date BETWEEN '2025-10-01' AND '2026-03-15'
        AND ingest_date NOT IN (SELECT ingest_date FROM blocked WHERE replayed)) AS stands
    FROM silver ANTI JOIN blocked USING (replayed, ingest_date)
)
SELECT entity, row_key, arg_max(batch_id, ingest_date) FILTER (NOT replayed) AS batch_before,
    arg_max(batch_id, ingest_date) FILTER (stands) AS batch_after
FROM usable WHERE stands OR NOT replayed
GROUP BY ALL

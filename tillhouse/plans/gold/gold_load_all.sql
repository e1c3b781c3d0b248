-- The batches that own each key's silver row of its latest date that is not blocked.
WITH blocked AS (
    SELECT ingest_date FROM clean_orders o
    WHERE order_date::DATE < ingest_date - 7 OR NOT EXISTS (
        SELECT 1 FROM clean_customers c
        WHERE customer_id = order_customer_id AND c.ingest_date <= o.ingest_date)
),
gold AS (
    SELECT * FROM all_clean ANTI JOIN blocked USING (ingest_date)
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY entity, row_key)
)
SELECT entity, batch_id, count(*) AS gold_rows, min(row_key) AS min_key, max(row_key) AS max_key
FROM gold GROUP BY ALL

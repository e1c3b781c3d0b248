-- Rows in and out on the dates that have a database batch waiting for silver.
WITH pending AS (
    SELECT entity, ingest_date, count(*) AS batches
    FROM manifests JOIN batch_states USING (batch_id, entity)
    WHERE stage IN ('VALIDATED', 'CRAWLED') AND NOT quarantined AND starts_with(source_name, 'db-')
    GROUP BY ALL
)
SELECT entity, ingest_date, coalesce(batches, 0) AS pending_batches, count(*) AS rows_in,
    count(DISTINCT row_key) FILTER (NOT (unreadable OR incomplete)) AS rows_out
FROM all_typed LEFT JOIN pending USING (entity, ingest_date)
WHERE ingest_date IN (SELECT ingest_date FROM pending)
GROUP BY ALL

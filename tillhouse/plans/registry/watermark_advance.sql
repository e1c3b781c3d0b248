-- The greatest loaded ceiling of each incremental feed, and the unloaded batches beyond it.
WITH windows AS (SELECT * FROM batch_windows WHERE load_type = 'incremental'),
furthest AS (
    SELECT source_name, entity, closes AS watermark, batch_id FROM windows
    WHERE is_loaded AND closes IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY source_name, entity ORDER BY closes DESC,
        batch_id DESC)
)
SELECT source_name, entity, watermark, f.batch_id, watermark - INTERVAL 1 DAY AS extract_from,
    count(closes) FILTER (NOT is_loaded AND (watermark IS NULL OR closes > watermark))
        AS batches_ahead
FROM windows LEFT JOIN furthest f USING (source_name, entity)
GROUP BY ALL

-- The most recently moved open batch of each source and entity.
WITH candidates AS (
    SELECT source_name, entity, batch_id, stage, stage_index,
        count(*) OVER (PARTITION BY source_name, entity) AS batches,
        (SELECT min(ingest_date) FROM batch_manifests d WHERE d.batch_id = m.batch_id)
            AS ingest_date
    FROM manifests m JOIN batch_states USING (batch_id, entity)
    WHERE stage <> 'LOADED' AND NOT quarantined
    QUALIFY 1 = row_number() OVER (PARTITION BY source_name, entity
        ORDER BY updated_at DESC, batch_id DESC)
)
SELECT source_name, entity, coalesce(batches, 0) AS open_batches,
    if(batch_id IS NULL, 'new', 'resume') AS action, batch_id, stage, ingest_date,
    ['LANDED', 'VALIDATED', 'CRAWLED', 'TRANSFORMED', 'DQ_PASSED', 'LOADED'][
        coalesce(stage_index, -1) + 2:] AS remaining_stages
FROM (SELECT DISTINCT source_name, entity FROM manifests)
LEFT JOIN candidates USING (source_name, entity)

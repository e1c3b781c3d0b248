-- Each landed batch against the run's budget, as of the last mark in the log.
SELECT batch_id, entity, landed_at, stage, loaded_at,
    CASE WHEN loaded_at <= due_at THEN 'loaded' WHEN loaded_at > due_at THEN 'loaded_late'
        WHEN quarantined THEN 'quarantined'
        WHEN (SELECT max(updated_at) FROM marks) > due_at THEN 'stalled' ELSE 'running' END
            AS status
FROM (SELECT batch_id, entity, reached_at AS landed_at, reached_at + INTERVAL 150 MINUTE AS due_at
    FROM reached WHERE stage = 'LANDED')
JOIN batch_states USING (batch_id, entity)
LEFT JOIN loaded USING (batch_id, entity)

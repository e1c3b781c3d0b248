-- The time from each batch's first arrival to gold, or to the report's time.
SELECT batch_id, entity, source_name, first_arrived_at, loaded_at,
    greatest(epoch_us(coalesce(loaded_at, TIMESTAMP '2026-04-01 04:00:00'))
        - epoch_us(first_arrived_at), 0) / 6e7 AS lag_minutes,
    CASE WHEN loaded_at IS NULL THEN if(lag_minutes <= 1560, 'pending', 'overdue')
        ELSE if(lag_minutes <= 1560, 'met', 'late') END AS status
FROM manifests
JOIN (SELECT batch_id, make_timestamp(epoch_us(min(arrived_at))) AS first_arrived_at
    FROM batch_manifests GROUP BY ALL) USING (batch_id)
LEFT JOIN (FROM loaded WHERE loaded_at <= '2026-04-01 04:00:00') USING (batch_id, entity)

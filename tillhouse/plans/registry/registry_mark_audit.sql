-- Each batch's marks replayed in order.
WITH replayed AS (
    SELECT *, stage_index > coalesce(max(stage_index) OVER (PARTITION BY batch_id, entity
        ORDER BY updated_at, stage_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)
            AS moved
    FROM marks
),
batches AS (
    SELECT batch_id, entity, stages, count(*) AS marks, count(*) FILTER (moved) AS applied,
        count(*) FILTER (NOT moved) AS ignored,
        count(*) FILTER (stage IN ('QUARANTINED', 'COMPLETED')) AS validator_marks,
        count(*) FILTER (stage_index IS NULL AND stage NOT IN ('QUARANTINED', 'COMPLETED'))
            AS refused,
        list(stage) FILTER (moved) AS taken, coalesce(max(stage_index) FILTER (moved), 0) AS highest
    FROM replayed GROUP BY ALL
)
SELECT * EXCLUDE (stages, taken, highest),
    [stage FOR stage IN stages[:highest] IF NOT list_contains(taken, stage)] AS bypassed
FROM batches

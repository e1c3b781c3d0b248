-- Each batch's first quarantine, and the first stage that it was marked with afterwards.
WITH cases AS (
    SELECT batch_id, entity, updated_at AS quarantined_at,
        CASE WHEN json_valid(detail) THEN detail ->> 'reason' END AS reason,
        updated_at + to_days([1, 1, 1, 1, 3, 2, 1][isodow(updated_at)]) AS due_at,
        (SELECT min(later.updated_at) FROM marks later
            WHERE later.batch_id = q.batch_id AND later.entity = q.entity
                AND later.stage_index IS NOT NULL AND later.updated_at > q.updated_at) AS triaged_at
    FROM marks q WHERE stage = 'QUARANTINED'
    QUALIFY 1 = row_number() OVER (PARTITION BY batch_id, entity ORDER BY updated_at,
        detail NULLS FIRST)
)
SELECT *, CASE WHEN triaged_at IS NULL THEN 'untriaged' WHEN triaged_at <= due_at THEN 'on_time'
    ELSE 'late' END AS status
FROM cases

-- Each batch's earliest mark of its highest stage.
SELECT batch_id, entity, stage, stage_index, detail, updated_at,
    stages[:stage_index + 1] AS stages_done, quarantined, stage_index < 5
        AND NOT quarantined AS is_open
FROM batch_states

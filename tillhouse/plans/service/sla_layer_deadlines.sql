-- Each scheduled run against the bronze and the silver deadline.
WITH finished AS (
    SELECT run_id, task_id, min(ended_at) AS ended FROM tries WHERE task_state = 'success'
    GROUP BY ALL
),
layers AS (
    SELECT run_id, 'bronze' AS layer, source_name,
        data_date + INTERVAL '26 hours 40 minutes' AS deadline_utc,
        (SELECT if(count(ended) = 6, max(ended), NULL) FROM finished f WHERE f.run_id = r.run_id
            AND task_id IN (SELECT 'land_bronze_' || entity FROM definitions)) AS ready_at
    FROM runs r WHERE run_type = 'scheduled'
    UNION ALL
    SELECT run_id, 'silver', source_name, data_date + INTERVAL '27 hours 15 minutes',
        (SELECT ended FROM finished f WHERE f.run_id = r.run_id AND task_id = 'glue_silver_done')
    FROM runs r WHERE run_type = 'scheduled'
)
SELECT *, coalesce(ready_at <= deadline_utc, false) AS ok,
    if(ok, 0, (epoch_us(ready_at) - epoch_us(deadline_utc)) / 6e7) AS late_minutes
FROM layers

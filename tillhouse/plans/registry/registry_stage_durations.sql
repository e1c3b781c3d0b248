-- The time between the stages that each batch reached, with percentiles by position.
WITH steps AS (
    SELECT entity, date_trunc('month', reached_at)::DATE AS step_month,
        lag(stage) OVER batch AS from_stage, stage AS to_stage,
        (epoch_us(reached_at) - epoch_us(lag(reached_at) OVER batch)) / 6e7 AS minutes
    FROM reached WHERE stage_index IS NOT NULL
    WINDOW batch AS (PARTITION BY batch_id, entity ORDER BY stage_index)
)
SELECT entity, step_month, from_stage, to_stage, count(*) AS batches, avg(minutes) AS mean_minutes,
    list(minutes ORDER BY minutes)[ceil(0.5 * count(*))::BIGINT] AS p50_minutes,
    list(minutes ORDER BY minutes)[ceil(0.95 * count(*))::BIGINT] AS p95_minutes,
    max(minutes) AS max_minutes
FROM steps WHERE from_stage IS NOT NULL
GROUP BY entity, step_month, from_stage, to_stage

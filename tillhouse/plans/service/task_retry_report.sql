-- How each task fared in the runs of a month, and what its failed tries cost.
WITH tasks AS (
    SELECT run_id, task_id, count(*) AS attempts,
        count(*) FILTER (task_state = 'failed') AS failures,
        count(*) FILTER (task_state = 'success') > 0 AS succeeded,
        epoch_us(min(started_at) FILTER (task_state = 'success')) - epoch_us(min(started_at))
            AS delay
    FROM tries WHERE try_number > 0 GROUP BY ALL
)
SELECT task_id, date_trunc('month', data_date)::DATE AS report_month, count(*) AS runs,
    count(*) FILTER (attempts > 1) AS retried_runs,
    count(*) FILTER (failures > 0 AND succeeded) AS recovered_runs,
    count(*) FILTER (NOT succeeded) AS failed_runs, sum(failures)::BIGINT AS failed_tries,
    max(attempts) AS most_tries, coalesce(sum(delay / 6e7), 0) AS minutes_lost
FROM tasks JOIN runs USING (run_id) GROUP BY ALL

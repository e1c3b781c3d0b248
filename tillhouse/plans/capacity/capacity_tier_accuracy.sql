-- The silver job's measured minutes in each capacity tier, next to the tier's estimate.
WITH timed AS (
    SELECT 1 + len([top FOR top IN [1, 10, 30, 60, 120] IF gb > top]) AS tier, gb,
        date_trunc('month', data_date)::DATE AS report_month,
        [4, 10, 20, 40, 80, 120][tier] AS number_of_workers,
        [10, 15, 25, 35, 55, 75][tier] AS estimated_minutes,
        (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS minutes
    FROM tries
    JOIN (SELECT source_name, ingest_date - 1 AS data_date, sum(volume) / 2 ** 30 AS gb
        FROM manifests GROUP BY ALL) USING (source_name, data_date)
    WHERE task_id = 'glue_silver_done' AND task_state = 'success' AND minutes IS NOT NULL
)
SELECT report_month, if(tier = 1, 'G.1X', 'G.2X') AS worker_type, number_of_workers,
    estimated_minutes, count(*) AS jobs, sum(gb) AS input_gb, avg(minutes) AS mean_minutes,
    max(minutes) AS max_minutes, count(*) FILTER (minutes > estimated_minutes) AS over_estimate,
    sum(minutes * number_of_workers / 60) AS worker_hours
FROM timed GROUP BY ALL

-- The successful waits for silver with their volume, split at the model's cutoff.
SELECT run_id, try_number, input_gb,
    (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS actual_minutes,
    data_date >= '2026-03-01' AS held_out
FROM tries
JOIN (SELECT source_name, ingest_date - 1 AS data_date, sum(volume) / 2 ** 30 AS input_gb
    FROM manifests GROUP BY ALL) USING (source_name, data_date)
WHERE task_id = 'glue_silver_done' AND task_state = 'success' AND actual_minutes IS NOT NULL

-- Each missed deadline with the earliest load of the same or a later data date.
SELECT b.run_id, b.source_name, b.data_date, b.deadline_utc, r.gold_ready_at AS recovered_at,
    r.run_id AS recovered_by,
    if(recovered_at < b.deadline_utc, 0,
        (epoch_us(recovered_at) - epoch_us(b.deadline_utc)) / 3.6e9)
        AS outage_hours,
    coalesce(outage_hours <= 4, false) AS within_rto
FROM runs b
LEFT JOIN runs r
    ON r.source_name = b.source_name AND r.data_date >= b.data_date AND r.gold_ready_at IS NOT NULL
WHERE b.run_type = 'scheduled' AND NOT b.ok
QUALIFY 1 = row_number() OVER (PARTITION BY b.run_id ORDER BY r.gold_ready_at, r.run_id)

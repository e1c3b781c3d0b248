-- Each run against the gold deadline.
SELECT run_id, source_name, data_date, deadline_utc, gold_ready_at, ok,
    if(ok, 0, round_even((epoch_us(gold_ready_at) - epoch_us(deadline_utc)) / 6e6, 0) / 10)
        AS lag_minutes,
    run_type = 'scheduled' AS counted
FROM runs

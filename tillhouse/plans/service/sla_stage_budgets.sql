-- Each task's elapsed and own time against its budget.
SELECT run_id, task_id, budget_minutes, count(started_at) AS tries,
    (epoch_us(max(ended_at)) - epoch_us(min(r.run_started_at))) / 6e7 AS elapsed_minutes,
    if(elapsed_minutes < budget_minutes, 0, elapsed_minutes - budget_minutes) AS overrun_minutes,
    (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 6e7 AS own_minutes,
    if(own_minutes < budget_minutes, 0, own_minutes - budget_minutes) AS own_overrun_minutes
FROM tries JOIN runs r USING (run_id)
GROUP BY run_id, task_id, budget_minutes

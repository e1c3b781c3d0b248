-- Each source's runs by month.
WITH months AS (
    SELECT source_name, date_trunc('month', data_date)::DATE AS report_month,
        count(*) FILTER (run_type = 'scheduled') AS scheduled_runs,
        count(*) FILTER (run_type <> 'scheduled') AS other_runs,
        count(gold_ready_at) FILTER (run_type = 'scheduled') AS successful_runs,
        count(*) FILTER (run_type = 'scheduled' AND ok) AS fresh_runs,
        successful_runs / nullif(scheduled_runs, 0) AS success_rate,
        fresh_runs / nullif(scheduled_runs, 0) AS freshness_rate,
        success_rate >= 0.99 AS target_met,
        count(*) FILTER (run_type = 'backfill'
            AND (gold_ready_at <= run_started_at + INTERVAL 2 HOUR) IS NOT TRUE) AS slow_backfills
    FROM runs GROUP BY source_name, report_month
)
SELECT m.* EXCLUDE (slow_backfills), p.success_rate AS previous_success_rate, m.slow_backfills
FROM months m
LEFT JOIN months p
    ON p.source_name = m.source_name AND p.report_month + INTERVAL 1 MONTH = m.report_month

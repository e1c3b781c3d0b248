-- The causes of incidents per source and night.
WITH scheduled AS (
    SELECT r.source_name, r.data_date + 1 AS ingest_date, r.ok, r.run_started_at,
        started_at, ended_at, budget_minutes
    FROM runs r JOIN tries USING (run_id) WHERE r.run_type = 'scheduled'
),
order_counts AS (
    SELECT source_name, ingest_date, sum(coalesce(row_count, 0)) AS n
    FROM manifests WHERE entity = 'orders' GROUP BY ALL
),
incidents (source_name, ingest_date, cause, severity) AS (
    SELECT source_name, ingest_date, 'gold_missed', 'P1' FROM scheduled WHERE NOT ok
    UNION SELECT source_name, ingest_date, 'run_over_budget', 'P2' FROM scheduled
    WHERE ended_at > run_started_at + INTERVAL 150 MINUTE
    UNION SELECT source_name, ingest_date, 'stage_over_budget', 'P2' FROM scheduled
    WHERE ended_at > started_at + to_minutes(budget_minutes)
    UNION SELECT t.source_name, t.ingest_date, 'row_count_delta', 'P2'
    FROM order_counts t
    JOIN order_counts y ON y.source_name = t.source_name AND y.ingest_date + 1 = t.ingest_date
    WHERE y.n > 0 AND 5 * abs(t.n - y.n) > y.n
    UNION SELECT source_name, ingest_date, 'quarantine', 'P3'
    FROM manifests JOIN marks USING (batch_id, entity) WHERE stage = 'QUARANTINED'
)
SELECT *, min(severity) OVER (PARTITION BY source_name, ingest_date) AS day_severity,
    if(severity = 'P3', 'ticket', 'on_call') AS route
FROM incidents

-- Monthly attainment without the misses that a declared exclusion excuses.
WITH declared AS (
    SELECT kind, source_name, make_timestamp(epoch_us(starts_at)) AS starts,
        coalesce(make_timestamp(epoch_us(ends_at)), 'infinity') AS ends,
        list_position(['late_source', 'provider_outage', 'force_majeure', 'change_freeze'], kind)
            AS precedence
    FROM sla_exclusions
),
excused AS (
    SELECT source_name, data_date, ok, (
        SELECT arg_min(kind, precedence) FROM declared d
        WHERE NOT ok AND coalesce(d.source_name = r.source_name, true)
            AND greatest(starts, deadline_utc - INTERVAL 2 HOUR) < least(ends, deadline_utc)
            AND (kind <> 'late_source'
                OR coalesce(gold_ready_at, 'infinity') <= ends + INTERVAL 2 HOUR)) AS excuse
    FROM runs r WHERE run_type = 'scheduled'
)
SELECT source_name, date_trunc('month', data_date)::DATE AS report_month,
    count(*) AS scheduled_runs,
    count(*) FILTER (NOT ok) AS breaches,
    count(*) FILTER (excuse = 'late_source') AS excused_late_source,
    count(*) FILTER (excuse = 'provider_outage') AS excused_provider_outage,
    count(*) FILTER (excuse = 'force_majeure') AS excused_force_majeure,
    count(*) FILTER (excuse = 'change_freeze') AS excused_change_freeze,
    breaches - count(excuse) AS counted_breaches,
    avg(ok::INT) AS attainment, avg(ok::INT) FILTER (excuse IS NULL) AS restated_attainment
FROM excused GROUP BY source_name, report_month

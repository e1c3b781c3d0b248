-- Each source's daily volumes by month.
WITH months AS (
    SELECT source_name, date_trunc('month', ingest_date)::DATE AS ingest_month,
        count(*)::INT AS active_days, sum(gb) AS total_gb, sum(gb) / count(*) AS mean_day_gb,
        max(gb) AS peak_day_gb, first(ingest_date ORDER BY gb DESC, ingest_date) AS peak_date,
        (count(*) FILTER (gb > 100))::INT AS days_over_headroom
    FROM (SELECT source_name, ingest_date, sum(volume) / 2 ** 30 AS gb FROM manifests GROUP BY ALL)
    GROUP BY ALL
)
SELECT m.*, m.mean_day_gb / nullif(p.mean_day_gb, 0) AS growth_factor
FROM months m
LEFT JOIN months p
    ON p.source_name = m.source_name AND p.ingest_month + INTERVAL 1 MONTH = m.ingest_month

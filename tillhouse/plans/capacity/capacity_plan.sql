-- The tier for each source's daily volume.
WITH days AS (
    SELECT source_name, ingest_date, count(*) AS batches, sum(volume)::BIGINT AS total_bytes,
        total_bytes / 2 ** 30 AS gb
    FROM manifests GROUP BY source_name, ingest_date
),
tiers AS (SELECT *, 1 + len([top FOR top IN [1, 10, 30, 60, 120] IF gb > top]) AS tier FROM days)
SELECT source_name, ingest_date, batches, total_bytes, round_even(gb * 100, 0) / 100 AS input_gb,
    if(tier = 1, 'G.1X', 'G.2X') AS worker_type,
        [4, 10, 20, 40, 80, 120][tier] AS number_of_workers,
    [10, 15, 25, 35, 55, 75][tier] AS estimated_minutes, tier = 6 AS beyond_tiers
FROM tiers

-- Silver rows per date, before and after the dates beyond thirteen months are dropped.
SELECT entity, ingest_date, count(*) AS rows_before, ingest_date < '2025-11-15' AS expired,
    count(*) FILTER (ingest_date >= '2025-11-15') AS rows_after
FROM all_clean GROUP BY ALL

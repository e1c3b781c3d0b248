-- The fate of each batch's raw rows against its manifest's count.
WITH landed AS (
    SELECT entity, batch_id, count(*) AS bronze, count(*)
        FILTER (unreadable OR incomplete) AS rejected
    FROM all_typed GROUP BY ALL
),
owners AS (SELECT entity, batch_id, count(*) AS gold FROM all_current GROUP BY ALL)
SELECT entity, batch_id, row_count AS manifest_rows, coalesce(bronze, 0) AS bronze_rows,
    coalesce(rejected, 0) AS rejected_rows,
    bronze_rows - rejected_rows - coalesce(gold, 0) AS superseded_rows,
    coalesce(gold, 0) AS gold_rows,
    manifest_rows - rejected_rows - superseded_rows - gold_rows AS unexplained_rows,
    CASE WHEN manifest_rows IS NULL THEN 'no_count' WHEN unexplained_rows = 0 THEN 'balanced'
        ELSE 'mismatch' END AS status
FROM landed LEFT JOIN owners USING (entity, batch_id) FULL JOIN manifests USING (entity, batch_id)
WHERE bronze IS NOT NULL
    OR entity IN (SELECT entity FROM definitions) AND starts_with(source_name, 'db-')

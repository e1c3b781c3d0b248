-- The days on which a source's silver rows differ by more than a fifth from the day before.
WITH days AS (
    SELECT source_name, c.entity, c.ingest_date, count(*) AS n
    FROM all_clean c JOIN manifests USING (batch_id)
    WHERE c.entity IN ('orders', 'order_items')
    GROUP BY ALL
)
SELECT y.source_name, y.entity, y.ingest_date + 1 AS ingest_date, coalesce(t.n, 0) AS today_rows,
    y.n AS yesterday_rows, (today_rows - y.n) / y.n AS change_ratio,
    abs(today_rows - y.n) / greatest(today_rows, 1) AS failures
FROM days y
LEFT JOIN days t
    ON t.source_name = y.source_name AND t.entity = y.entity AND t.ingest_date = y.ingest_date + 1
WHERE 5 * abs(coalesce(t.n, 0) - y.n) > y.n
    AND y.ingest_date < (SELECT max(ingest_date) FROM all_clean c WHERE c.entity = y.entity)

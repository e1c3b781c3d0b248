-- The gate's checks on silver, and whether each date is free of failures.
WITH days AS (
    SELECT entity, ingest_date, sum(copies) AS t, sum(incomplete) AS incomplete,
        count(*) FILTER (copies > 1) AS repeated
    FROM (SELECT entity, ingest_date, row_key, count(*) AS copies,
        sum(incomplete::INT) AS incomplete
        FROM all_clean GROUP BY ALL)
    GROUP BY ALL
),
checks (entity, ingest_date, check_name, failures) AS (
    SELECT entity, ingest_date, 'null_check', incomplete::DOUBLE FROM days
    UNION ALL SELECT entity, ingest_date, 'duplicate_pk', repeated FROM days
    UNION ALL
    SELECT d.entity, d.ingest_date, 'row_count_delta',
        if(abs(d.t - y.t) / y.t > 0.2, abs(d.t - y.t) / d.t, 0)
    FROM days d LEFT JOIN days y ON y.entity = d.entity AND y.ingest_date = d.ingest_date - 1
    UNION ALL
    SELECT 'orders', ingest_date, 'freshness', count(*) FILTER (order_date::DATE < ingest_date - 7)
    FROM clean_orders GROUP BY ingest_date
    UNION ALL
    SELECT 'orders', ingest_date, 'orphan_fk_orders', count(*) FILTER (NOT EXISTS (
        SELECT 1 FROM clean_customers c
        WHERE customer_id = order_customer_id AND c.ingest_date <= o.ingest_date))
    FROM clean_orders o GROUP BY ingest_date
)
SELECT *, bool_and(status <> 'fail') OVER (PARTITION BY ingest_date) AS date_passed
FROM (
    SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN check_name = 'row_count_delta' THEN 'warn'
        ELSE 'fail' END AS status
    FROM checks)

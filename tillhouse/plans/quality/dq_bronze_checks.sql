-- Incomplete rows and repeated keys among all raw rows of a date.
SELECT entity, ingest_date, sum(copies)::BIGINT AS row_count, sum(incomplete)::BIGINT AS null_check,
    count(*) FILTER (copies > 1) AS duplicate_pk, (sum(copies) - count(*))::BIGINT AS surplus_rows,
    max(copies) AS largest_group
FROM (SELECT entity, ingest_date, row_key, count(*) AS copies, sum(incomplete::INT) AS incomplete
    FROM all_typed GROUP BY ALL)
GROUP BY ALL

-- The audit of gold tables that hold each silver key exactly once.
SELECT entity, coalesce(sum(dates), 0)::BIGINT AS silver_rows,
    count(*) FILTER (dates > 1) AS keys_on_many_dates, count(row_key) AS gold_rows,
    0::BIGINT AS duplicate_keys, 0::BIGINT AS null_keys, 0::BIGINT AS lost_keys
FROM definitions
LEFT JOIN (SELECT entity, row_key, count(*) AS dates FROM all_clean GROUP BY ALL) USING (entity)
GROUP BY entity

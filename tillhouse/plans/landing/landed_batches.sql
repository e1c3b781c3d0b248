-- The manifests of a full landing, without their random ids and their file sizes.
SELECT source_name, entity, DATE '2026-04-01' AS ingest_date,
    if(entity IN ('orders', 'order_items'), 'incremental', 'full_snapshot') AS load_type,
    count(line_no) AS row_count, [split_part(field, ':', 1) FOR field IN fields] AS field_names
FROM (SELECT DISTINCT source_name, entity FROM source_lines)
JOIN definitions USING (entity)
LEFT JOIN landable USING (source_name, entity)
GROUP BY source_name, entity, fields

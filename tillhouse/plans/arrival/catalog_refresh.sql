-- The data files of the raw store by batch folder.
SELECT parts[2] AS source_name, parts[3] AS entity, try_cast(parts[4][13:] AS DATE) AS ingest_date,
    parts[5][10:] AS batch_id, count(*) AS file_count, sum(strlen(body))::BIGINT AS byte_count,
    sum(len(regexp_extract_all(body, '[^\n]+')))::BIGINT AS record_count,
    make_timestamp(epoch_us(max(modified_at))) AS last_modified
FROM (SELECT *, string_split(object_key, '/') AS parts FROM landed_files)
WHERE object_key SIMILAR TO 'raw/[^/]+/[^/]+/ingest_date=\d{4}-\d\d-\d\d/batch_id=[^/]+/[^/]*\.csv'
    AND ingest_date IS NOT NULL
GROUP BY ALL

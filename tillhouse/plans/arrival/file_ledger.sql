-- Each received file with the first of the same source that had the same body.
SELECT object_key, split_part(object_key, '/', 2) AS source_name, strlen(body) AS byte_count,
    md5(body) AS checksum,
    first(object_key) OVER (PARTITION BY source_name, body ORDER BY modified_at, object_key)
        AS first_key,
    first_key <> object_key AS is_repeat
FROM landed_files
WHERE object_key SIMILAR TO 'raw/[^/]+/.*\.csv' AND body <> ''

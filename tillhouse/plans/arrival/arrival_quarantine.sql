-- The objects in the folders of unsettled batches that fail validation.
SELECT batch_id, object_key, entity,
    concat_ws('/', 'quarantine', entity, batch_id, regexp_extract(object_key, '[^/]*$'))
        AS quarantine_key,
    reason, strlen(body) AS byte_count, md5(body) AS checksum
FROM checked_manifests
JOIN landed_files
    ON regexp_replace(object_key, '[^/]*$', '') = regexp_replace(s3_prefix, '^s3://[^/]*/', '')
WHERE reason <> 'ok' AND batch_id NOT IN (FROM settled)

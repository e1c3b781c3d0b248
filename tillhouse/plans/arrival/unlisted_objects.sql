-- The raw objects that no delivery of any manifest lists.
WITH listed (object_key) AS (
    SELECT unnest(files).object_key FROM batch_manifests
    UNION SELECT unnest(document.files).key FROM uploaded_manifests
),
announced (batch_id) AS (
    SELECT batch_id FROM batch_manifests UNION SELECT document.batch_id FROM uploaded_manifests
),
objects AS (
    SELECT object_key, strlen(body) AS byte_count,
        make_timestamp(epoch_us(modified_at)) AS modified_at,
        nullif(regexp_extract(object_key, '/batch_id=([^/]+)/[^/]*$', 1), '') AS batch_id
    FROM landed_files ANTI JOIN listed USING (object_key)
    WHERE starts_with(object_key, 'raw/') AND NOT ends_with(object_key, '_MANIFEST.json')
)
SELECT object_key, objects.batch_id,
    CASE WHEN objects.batch_id IS NULL THEN 'outside_any_batch'
        WHEN announced.batch_id IS NULL THEN 'batch_not_announced'
        ELSE 'not_in_manifest' END AS finding,
    byte_count, modified_at
FROM objects LEFT JOIN announced ON announced.batch_id = objects.batch_id

-- The files that manifest documents list, or one empty entry if they list none.
SELECT object_key AS manifest_key, coalesce(place, 0)::INT AS file_no,
    document IS NOT NULL AS readable, document.batch_id, document.entity,
    document.source AS source_name, document.ingest_date, document.row_count, document.arrived_at,
    file['key'] AS file_key, file.bytes AS file_bytes, file.checksum AS file_checksum,
    file['rows'] AS file_rows
FROM uploaded_manifests
LEFT JOIN (
    SELECT object_key, unnest(document.files) AS file,
        generate_subscripts(document.files, 1) AS place
    FROM uploaded_manifests) USING (object_key)

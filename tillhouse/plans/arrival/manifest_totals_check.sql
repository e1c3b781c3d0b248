-- Each manifest's claims next to the sums of its file list.
SELECT batch_id, entity, row_count, file_count, coalesce(len(files), 0)::INT AS listed_files,
    coalesce(list_sum([f.row_count FOR f IN files]), 0)::BIGINT AS listed_rows,
    coalesce(list_sum([f.byte_count FOR f IN files]), 0)::BIGINT AS listed_bytes,
    coalesce(row_count = listed_rows AND file_count = listed_files, false) AS consistent,
    deliveries, landings
FROM manifests
JOIN (SELECT batch_id, count(*) AS deliveries, count(DISTINCT arrived_at) AS landings
    FROM batch_manifests GROUP BY ALL) USING (batch_id)

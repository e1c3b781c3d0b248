-- The files that half the landed bytes fill.
SELECT entity, ingest_date, sum(volume)::BIGINT AS total_bytes,
    sum(coalesce(len(files), 0))::BIGINT AS listed_files,
    ceil(greatest(total_bytes // 2, 1) / 134217728)::BIGINT AS target_files,
    listed_files > target_files AS too_many_files
FROM manifests GROUP BY entity, ingest_date

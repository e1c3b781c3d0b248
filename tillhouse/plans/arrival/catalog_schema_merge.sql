-- Every column that an entity's batches have declared.
WITH seen AS (
    SELECT entity, field_name, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen,
        count(*) AS batches, list_sort(list_distinct(list(field_type))) AS field_types,
        first(field_type ORDER BY arrived_at DESC, batch_id DESC) AS latest_type
    FROM declared_fields GROUP BY ALL
)
SELECT entity, field_name, first_seen, last_seen, batches,
    (SELECT count(*) FROM manifests m
        WHERE m.entity = s.entity AND m.ingest_date >= first_seen AND m.batch_id NOT IN (
            SELECT batch_id FROM declared_fields d WHERE d.field_name = s.field_name)
    ) AS batches_without,
    field_types, latest_type
FROM seen s

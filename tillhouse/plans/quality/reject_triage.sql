-- Every raw value checked against its column's type, and the faults by column.
WITH documents (entity, batch_id, ingest_date, document) AS (
    SELECT 'departments', batch_id, ingest_date, to_json(t) FROM raw_departments t
    UNION ALL SELECT 'categories', batch_id, ingest_date, to_json(t) FROM raw_categories t
    UNION ALL SELECT 'customers', batch_id, ingest_date, to_json(t) FROM raw_customers t
    UNION ALL SELECT 'products', batch_id, ingest_date, to_json(t) FROM raw_products t
    UNION ALL SELECT 'orders', batch_id, ingest_date, to_json(t) FROM raw_orders t
    UNION ALL SELECT 'order_items', batch_id, ingest_date, to_json(t) FROM raw_order_items t
),
checked AS (
    SELECT entity, field_name, batch_id, ingest_date, required, document ->> field_name AS text,
        text IS NULL OR expected_type <> 'string' AND trim(text, ' ') = '' AS blank,
        CASE expected_type
            WHEN 'int' THEN text SIMILAR TO ' *[+-]?\d+ *' AND try_cast(text AS INT) IS NOT NULL
            WHEN 'float' THEN text SIMILAR TO ' *[+-]?\d+(\.\d+)? *'
            WHEN 'timestamp' THEN coalesce(try_cast(text AS TIMESTAMP) >= '0001-01-01', false)
                AND text SIMILAR TO ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *'
            ELSE true END AS readable
    FROM documents JOIN defined_fields USING (entity)
),
faults AS (
    SELECT entity, field_name, if(blank, 'null_mandatory', 'unreadable') AS problem, batch_id,
        ingest_date, if(blank, NULL, text) AS offending,
        if(blank, NULL, count(*) OVER (PARTITION BY entity, field_name, text)) AS same_text
    FROM checked WHERE if(blank, required, NOT readable)
)
SELECT entity, field_name, problem, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
    min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date,
    first(offending ORDER BY same_text DESC, offending) AS top_value,
        max(same_text) AS top_value_rows
FROM faults GROUP BY ALL

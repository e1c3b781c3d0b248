-- The newest sound record per order and date in the uploads that are intact and compatible.
WITH uploads AS (
    SELECT document.*, from_json(body -> 'schema', '[{"name": "VARCHAR", "type": "VARCHAR"}]')
        AS fields,
        [field.name FOR field IN fields] AS names
    FROM (
        SELECT document, CASE WHEN json_valid(body) THEN body END AS body
        FROM uploaded_manifests u JOIN landed_files USING (object_key)
        WHERE document.batch_id IS NOT NULL AND document.entity IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY document.batch_id ORDER BY u.modified_at, object_key))
    WHERE document.entity = 'orders' AND document.ingest_date IS NOT NULL
),
parts AS (
    SELECT batch_id, body,
        coalesce(strlen(body) = claim.bytes AND md5(body) = claim.checksum, false) AS intact
    FROM (SELECT batch_id, unnest(files) AS claim FROM uploads)
    LEFT JOIN landed_files ON object_key = claim.key
),
admitted AS (
    SELECT * FROM uploads u
    WHERE row_count > 0 AND batch_id NOT IN (SELECT batch_id FROM parts WHERE NOT intact)
        AND NOT EXISTS (
            SELECT 1 FROM defined_fields e
            WHERE e.entity = 'orders'
                AND coalesce(fields[list_position(names, field_name)].type, '')
                NOT IN (expected_type, replace(expected_type, 'big', '')))
),
uploaded_records AS (
    SELECT batch_id, ingest_date, arrived_at, names,
        [CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END
            FOR part IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),', 1)] AS found,
        list_resize(found, len(names), '') AS f
    FROM admitted
    JOIN (SELECT batch_id, unnest(string_split(body, chr(10))) AS line FROM parts) USING (batch_id)
    WHERE line <> ''
)
SELECT * EXCLUDE (arrived_at) FROM (
    SELECT try_cast(regexp_extract(f[list_position(names, 'order_id')],
            '^ *([+-]?\d+) *$', 1) AS BIGINT) AS order_id,
        try_cast(regexp_extract(f[list_position(names, 'order_date')],
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?) *$', 1) AS TIMESTAMP)
            AS order_date,
        try_cast(regexp_extract(f[list_position(names, 'order_customer_id')],
            '^ *([+-]?\d+) *$', 1) AS BIGINT) AS order_customer_id,
        f[list_position(names, 'order_status')] AS order_status, batch_id, ingest_date, arrived_at
    FROM uploaded_records WHERE len(found) <= len(names))
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND order_customer_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY order_id, ingest_date
    ORDER BY arrived_at DESC NULLS FIRST, batch_id DESC,
        order_date DESC, order_customer_id DESC, order_status DESC)

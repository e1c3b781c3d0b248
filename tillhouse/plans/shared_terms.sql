-- The terms that the statements beside the named queries are written in.
WITH RECURSIVE

-- Raw rows, typed and masked. `unreadable`: some text is not of its column's type.
-- `incomplete`: a required value is null once typed. A row that is neither is sound.
typed_departments AS (
    SELECT *, false AS unreadable, department_id IS NULL OR department_name IS NULL AS incomplete
    FROM raw_departments
),
typed_categories AS (
    SELECT *, false AS unreadable,
        category_id IS NULL OR category_department_id IS NULL OR category_name IS NULL AS incomplete
    FROM raw_categories
),
typed_customers AS (
    SELECT * REPLACE (
            sha256(customer_email) AS customer_email,
            sha256(customer_password) AS customer_password),
        false AS unreadable,
        customer_id IS NULL OR customer_fname IS NULL OR customer_lname IS NULL
            OR customer_email IS NULL AS incomplete
    FROM raw_customers
),
typed_products AS (
    SELECT * EXCLUDE (price) REPLACE (price AS product_price),
        price IS NULL AND trim(coalesce(product_price, ''), ' ') <> '' AS unreadable,
        product_id IS NULL OR product_category_id IS NULL OR product_name IS NULL AS incomplete
    FROM (
        SELECT *, try_cast(
            regexp_extract(product_price, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS price
        FROM raw_products)
),
typed_orders AS (
    SELECT * EXCLUDE (text, moment) REPLACE (moment AS order_date),
        moment IS NULL AND trim(coalesce(order_date, ''), ' ') <> '' AS unreadable,
        order_id IS NULL OR moment IS NULL OR order_customer_id IS NULL
            OR order_status IS NULL AS incomplete
    FROM (
        SELECT *, regexp_extract(
                order_date, '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?) *$', 1)
                    AS text,
            CASE WHEN text >= '0001' THEN try_cast(text AS TIMESTAMP) END AS moment
        FROM raw_orders)
),
typed_items AS (
    SELECT * EXCLUDE (quantity, subtotal, price) REPLACE (
            quantity AS order_item_quantity, subtotal AS order_item_subtotal,
            price AS order_item_product_price),
        quantity IS NULL AND trim(coalesce(order_item_quantity, ''), ' ') <> ''
            OR subtotal IS NULL AND trim(coalesce(order_item_subtotal, ''), ' ') <> ''
            OR price IS NULL AND trim(coalesce(order_item_product_price, ''), ' ') <> ''
            AS unreadable,
        order_item_id IS NULL OR order_item_order_id IS NULL OR order_item_product_id IS NULL
            OR quantity IS NULL OR subtotal IS NULL AS incomplete
    FROM (
        SELECT *,
            try_cast(regexp_extract(order_item_quantity, '^ *([+-]?\d+) *$', 1) AS INT) AS quantity,
            try_cast(regexp_extract(
                order_item_subtotal, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS subtotal,
            try_cast(regexp_extract(
                order_item_product_price, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS price
        FROM raw_order_items)
),

-- Silver: the newest sound row per key and ingest date.
clean_departments AS (
    SELECT * FROM typed_departments WHERE NOT (unreadable OR incomplete)
    QUALIFY 1 = row_number() OVER (PARTITION BY department_id, ingest_date
        ORDER BY arrived_at DESC NULLS FIRST, batch_id DESC, department_name DESC)
),
clean_categories AS (
    SELECT * FROM typed_categories WHERE NOT (unreadable OR incomplete)
    QUALIFY 1 = row_number() OVER (PARTITION BY category_id, ingest_date
        ORDER BY arrived_at DESC NULLS FIRST, batch_id DESC,
            category_department_id DESC, category_name DESC)
),
clean_customers AS (
    SELECT * FROM typed_customers WHERE NOT (unreadable OR incomplete)
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id, ingest_date
        ORDER BY arrived_at DESC NULLS FIRST, batch_id DESC,
            customer_fname DESC, customer_lname DESC, customer_email DESC,
            customer_password DESC NULLS LAST, customer_street DESC NULLS LAST,
            customer_city DESC NULLS LAST, customer_state DESC NULLS LAST,
            customer_zipcode DESC NULLS LAST)
),
clean_products AS (
    SELECT * FROM typed_products WHERE NOT (unreadable OR incomplete)
    QUALIFY 1 = row_number() OVER (PARTITION BY product_id, ingest_date
        ORDER BY arrived_at DESC NULLS FIRST, batch_id DESC,
            product_category_id DESC, product_name DESC, product_description DESC NULLS LAST,
            product_price DESC NULLS LAST, product_image DESC NULLS LAST)
),
clean_orders AS (
    SELECT * FROM typed_orders WHERE NOT (unreadable OR incomplete)
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id, ingest_date
        ORDER BY arrived_at DESC NULLS FIRST, batch_id DESC,
            order_date DESC, order_customer_id DESC, order_status DESC)
),
clean_items AS (
    SELECT * FROM typed_items WHERE NOT (unreadable OR incomplete)
    QUALIFY 1 = row_number() OVER (PARTITION BY order_item_id, ingest_date
        ORDER BY arrived_at DESC NULLS FIRST, batch_id DESC,
            order_item_order_id DESC, order_item_product_id DESC, order_item_quantity DESC,
            order_item_subtotal DESC, order_item_product_price DESC NULLS LAST)
),

-- Current rows: each key's silver row of the latest ingest date.
current_departments AS (
    SELECT * FROM clean_departments
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY department_id)
),
current_categories AS (
    SELECT * FROM clean_categories
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY category_id)
),
current_customers AS (
    SELECT * FROM clean_customers
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY customer_id)
),
current_products AS (
    SELECT * FROM clean_products
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY product_id)
),
current_orders AS (
    SELECT *, order_date::DATE AS order_day FROM clean_orders
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY order_id)
),
current_items AS (
    SELECT * FROM clean_items
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY order_item_id)
),

-- The same for all entities at once. `content` is equal for rows that are copies.
all_typed (entity, row_key, batch_id, ingest_date, arrived_at, unreadable, incomplete, content) AS (
    SELECT 'departments', department_id, batch_id, ingest_date, arrived_at, unreadable, incomplete,
        to_json(t) FROM typed_departments t
    UNION ALL SELECT 'categories', category_id, batch_id, ingest_date, arrived_at, unreadable,
        incomplete, to_json(t) FROM typed_categories t
    UNION ALL SELECT 'customers', customer_id, batch_id, ingest_date, arrived_at, unreadable,
        incomplete, to_json(t) FROM typed_customers t
    UNION ALL SELECT 'products', product_id, batch_id, ingest_date, arrived_at, unreadable,
        incomplete, to_json(t) FROM typed_products t
    UNION ALL SELECT 'orders', order_id, batch_id, ingest_date, arrived_at, unreadable,
        incomplete, to_json(t) FROM typed_orders t
    UNION ALL SELECT 'order_items', order_item_id, batch_id, ingest_date, arrived_at, unreadable,
        incomplete, to_json(t) FROM typed_items t
),
all_clean AS (
    SELECT * FROM all_typed WHERE NOT (unreadable OR incomplete)
    QUALIFY 1 = row_number() OVER (PARTITION BY entity, row_key, ingest_date
        ORDER BY arrived_at DESC NULLS FIRST, batch_id DESC)
),
all_current AS (
    SELECT * FROM all_clean
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY entity, row_key)
),

-- The entities' columns in order, as name:type, with ! after those that are required.
definitions (entity, fields) AS (VALUES
    ('departments', ['department_id:bigint!', 'department_name:string!']),
    ('categories', ['category_id:bigint!', 'category_department_id:bigint!',
        'category_name:string!']),
    ('customers', ['customer_id:bigint!', 'customer_fname:string!', 'customer_lname:string!',
        'customer_email:string!', 'customer_password:string', 'customer_street:string',
        'customer_city:string', 'customer_state:string', 'customer_zipcode:string']),
    ('products', ['product_id:bigint!', 'product_category_id:bigint!', 'product_name:string!',
        'product_description:string', 'product_price:float', 'product_image:string']),
    ('orders', ['order_id:bigint!', 'order_date:timestamp!', 'order_customer_id:bigint!',
        'order_status:string!']),
    ('order_items', ['order_item_id:bigint!', 'order_item_order_id:bigint!',
        'order_item_product_id:bigint!', 'order_item_quantity:int!', 'order_item_subtotal:float!',
        'order_item_product_price:float'])
),
defined_fields AS (
    SELECT entity, split_part(field, ':', 1) AS field_name,
        rtrim(split_part(field, ':', 2), '!') AS expected_type, field LIKE '%!' AS required
    FROM (SELECT entity, unnest(fields) AS field FROM definitions)
),

-- Sales.
sold_lines AS (
    SELECT order_item_id, order_id, order_day, order_status, order_customer_id AS customer_id,
        order_item_product_id AS product_id, order_item_quantity AS quantity,
        order_item_subtotal AS subtotal, order_item_product_price AS price, i.batch_id
    FROM current_items i JOIN current_orders ON order_item_order_id = order_id
),
order_totals AS (
    SELECT o.order_id, o.order_date, o.order_day, o.order_status, order_customer_id AS customer_id,
        count(order_item_id) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(subtotal), 0) AS revenue,
        coalesce(sum(round(subtotal::DECIMAL(30, 8) * 100)), 0)::BIGINT AS revenue_cents
    FROM current_orders o LEFT JOIN sold_lines USING (order_id)
    GROUP BY ALL
),

-- Export lines split into fields; `f` is padded, and `landable` leaves out those that are too long.
records AS (
    SELECT source_name, entity, line_no, len(fields) AS expected_count,
        [CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END
            FOR part IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,]*),', 1)] AS found,
        len(found) AS field_count, list_resize(found, expected_count, '') AS f
    FROM source_lines JOIN definitions USING (entity)
    WHERE line_text <> ''
),
landable AS (SELECT * FROM records WHERE field_count <= expected_count),
order_records AS (
    SELECT source_name, f,
        try_cast(regexp_extract(f[1], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS order_id,
        try_cast(regexp_extract(f[2],
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?) *$', 1)
            AS TIMESTAMP) AS order_date,
        try_cast(regexp_extract(f[3], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS order_customer_id,
        f[4] AS order_status
    FROM landable WHERE entity = 'orders'
),

-- What the next daily run extracts, and the sources whose orders name an unknown customer.
window_orders AS (
    SELECT * FROM order_records WHERE order_date > '2026-03-25' AND order_date <= '2026-04-01'
),
window_items AS (
    SELECT source_name, f FROM landable i
    WHERE entity = 'order_items' AND EXISTS (
        SELECT 1 FROM window_orders o
        WHERE o.source_name = i.source_name
            AND o.order_id = try_cast(regexp_extract(i.f[2], '^ *([+-]?\d+) *$', 1) AS BIGINT))
),
run_orders AS (
    SELECT * FROM window_orders WHERE order_id IS NOT NULL AND order_customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY source_name, order_id
        ORDER BY order_date DESC, order_customer_id DESC, order_status DESC)
),
gated_sources AS (
    SELECT DISTINCT source_name FROM run_orders o
    WHERE NOT EXISTS (
        SELECT 1 FROM landable c
        WHERE entity = 'customers'
            AND try_cast(regexp_extract(c.f[1], '^ *([+-]?\d+) *$', 1) AS BIGINT)
                = order_customer_id)
),

-- Manifests, their files and columns, and what a check of the files finds.
manifests AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
        (coalesce(list_sum([f.byte_count FOR f IN files]), 0) + coalesce(bytes_extra, 0))::BIGINT
            AS volume
    FROM batch_manifests m
    QUALIFY 1 = row_number() OVER (PARTITION BY batch_id ORDER BY m.arrived_at DESC)
),
declared_fields AS (
    SELECT batch_id, entity, ingest_date, arrived_at, place, field.field_name, field.field_type
    FROM (SELECT *, unnest(schema_fields) AS field, generate_subscripts(schema_fields, 1) AS place
        FROM manifests)
    WHERE field.field_name IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY batch_id, field.field_name)
),
listed_files AS (
    SELECT batch_id, place, body,
        CASE WHEN body IS NULL THEN 'missing file '
            WHEN strlen(body) IS DISTINCT FROM claim.byte_count THEN 'size mismatch on '
            WHEN md5(body) IS DISTINCT FROM claim.checksum THEN 'checksum mismatch on '
        END || coalesce(claim.object_key, '') AS fault
    FROM (SELECT batch_id, unnest(files) AS claim, generate_subscripts(files, 1) AS place
        FROM manifests)
    LEFT JOIN landed_files ON object_key = claim.object_key
),
checked_manifests AS (
    SELECT *, CASE WHEN coalesce(row_count, 0) <= 0 THEN 'row_count is zero'
        ELSE coalesce((SELECT arg_min(fault, place) FROM listed_files l
            WHERE l.batch_id = m.batch_id AND fault IS NOT NULL), 'ok') END AS reason
    FROM manifests m
),
uploaded_manifests AS (
    SELECT object_key, modified_at,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN from_json(body, '{
            "batch_id": "VARCHAR", "entity": "VARCHAR", "source": "VARCHAR", "ingest_date": "DATE",
            "row_count": "BIGINT", "arrived_at": "TIMESTAMP", "files": [
                {"key": "VARCHAR", "bytes": "BIGINT", "checksum": "VARCHAR", "rows": "BIGINT"}]}')
        END AS document
    FROM landed_files WHERE ends_with(object_key, '_MANIFEST.json')
),

-- Supplier feeds: the records of intact, compatible batches, and the newest per product and date.
feed_records AS (
    SELECT batch_id, ingest_date, arrived_at, len(schema_fields) AS declared,
        [field.field_name FOR field IN schema_fields] AS names,
        [CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END
            FOR part IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),', 1)] AS found,
        list_resize(found, declared, '') AS f
    FROM checked_manifests m
    JOIN (SELECT batch_id, unnest(string_split(body, chr(10))) AS line FROM listed_files)
        USING (batch_id)
    WHERE entity = 'products' AND starts_with(source_name, 'sftp-') AND reason = 'ok' AND line <> ''
        AND NOT EXISTS (
            SELECT 1 FROM defined_fields e
            LEFT JOIN (SELECT * FROM declared_fields d WHERE d.batch_id = m.batch_id)
                USING (field_name)
            WHERE e.entity = 'products' AND CASE WHEN place IS NULL THEN required
                ELSE coalesce(field_type, '')
                    NOT IN (expected_type, replace(expected_type, 'big', ''))
            END)
),
feed_products AS (
    SELECT * FROM (
        SELECT try_cast(regexp_extract(f[list_position(names, 'product_id')],
                '^ *([+-]?\d+) *$', 1) AS BIGINT) AS product_id,
            try_cast(regexp_extract(f[list_position(names, 'product_category_id')],
                '^ *([+-]?\d+) *$', 1) AS BIGINT) AS product_category_id,
            f[list_position(names, 'product_name')] AS product_name,
            f[list_position(names, 'product_description')] AS product_description,
            trim(coalesce(f[list_position(names, 'product_price')], ''), ' ') AS price_text,
            try_cast(regexp_extract(price_text, '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS product_price,
            f[list_position(names, 'product_image')] AS product_image,
            f[list_position(names, 'product_brand')] AS product_brand,
            batch_id, ingest_date, arrived_at
        FROM feed_records WHERE len(found) <= declared)
    WHERE product_id IS NOT NULL AND product_category_id IS NOT NULL
        AND (product_price IS NOT NULL OR price_text = '')
    QUALIFY 1 = row_number() OVER (PARTITION BY product_id, ingest_date
        ORDER BY arrived_at DESC, batch_id DESC, product_category_id DESC, product_name DESC,
            product_description DESC NULLS LAST, product_price DESC NULLS LAST,
            product_image DESC NULLS LAST, product_brand DESC NULLS LAST)
),

-- The registry: marks with their stage's index, and when each batch first got each name.
marks AS (
    SELECT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at),
        ['LANDED', 'VALIDATED', 'CRAWLED', 'TRANSFORMED', 'DQ_PASSED', 'LOADED'] AS stages,
        list_position(stages, stage) - 1 AS stage_index
    FROM registry_log
),
reached AS (
    SELECT batch_id, entity, stage, stage_index, min(updated_at) AS reached_at FROM marks
    GROUP BY ALL
),
loaded AS (SELECT batch_id, entity, reached_at AS loaded_at FROM reached WHERE stage = 'LOADED'),
settled AS (SELECT batch_id FROM marks WHERE stage IN ('VALIDATED', 'QUARANTINED', 'COMPLETED')),
batch_states AS (
    SELECT *, bool_or(stage = 'QUARANTINED') OVER (PARTITION BY batch_id, entity) AS quarantined
    FROM marks
    QUALIFY stage_index IS NOT NULL AND 1 = row_number() OVER (PARTITION BY batch_id, entity
        ORDER BY stage_index DESC NULLS LAST, updated_at, detail NULLS FIRST)
),
batch_windows AS (
    SELECT source_name, entity, batch_id, load_type, loaded_at IS NOT NULL AS is_loaded,
        try_cast(regexp_extract(watermark_used,
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?) *$', 1)
            AS TIMESTAMP) AS opens,
        try_cast(regexp_extract(ceiling_used,
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?) *$', 1)
            AS TIMESTAMP) AS closes
    FROM manifests LEFT JOIN loaded USING (batch_id, entity)
),

-- The scheduler's history.
tries AS (
    SELECT * REPLACE (
            make_timestamp(epoch_us(run_started_at)) AS run_started_at,
            make_timestamp(epoch_us(started_at)) AS started_at,
            make_timestamp(epoch_us(ended_at)) AS ended_at),
        CASE WHEN contains(task_id, 'land_bronze') THEN 30
            WHEN contains(task_id, 'lambda_arrival_validation') THEN 10
            WHEN contains(task_id, 'glue_crawler_ready') THEN 45
            WHEN contains(task_id, 'glue_silver_job') THEN 90
            WHEN contains(task_id, 'athena_dq_gate') THEN 15
            ELSE 30 END AS budget_minutes
    FROM task_runs
),
runs AS (
    SELECT *, data_date + INTERVAL 28 HOUR AS deadline_utc,
        coalesce(gold_ready_at <= deadline_utc, false) AS ok
    FROM (
        SELECT run_id, min(source_name) AS source_name, min(run_type) AS run_type,
            min(data_date) AS data_date, min(run_started_at) AS run_started_at,
            min(ended_at) FILTER (task_id = 'redshift_load' AND task_state = 'success')
                AS gold_ready_at
        FROM tries GROUP BY run_id)
),

-- The event service: usable answers, and the usable events on them.
good_pages AS (
    SELECT * FROM (
        SELECT request_id, pull_id, page_cursor, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
            CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN from_json(body, '{
                "next": "VARCHAR", "events": [{"event_id": "BIGINT", "at": "VARCHAR",
                    "kind": "VARCHAR", "customer_id": "BIGINT", "product_id": "BIGINT"}]}')
            END AS page
        FROM api_pages WHERE http_status = 200)
    WHERE page IS NOT NULL
),
event_deliveries AS (
    SELECT * FROM (
        SELECT request_id, fetched_at, place, e.event_id, e.kind, e.customer_id, e.product_id,
            try_cast(regexp_extract(e['at'],
                '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?) *$', 1)
                AS TIMESTAMP) AS event_time
        FROM (SELECT *, unnest(page.events) AS e, generate_subscripts(page.events, 1) AS place
            FROM good_pages))
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL
)


-- The silver rows of each channel, entity and date, and how many of them are held or in gold.
WITH uploads AS (
    SELECT document.* FROM uploaded_manifests
    WHERE document.batch_id IS NOT NULL AND document.entity IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY document.batch_id ORDER BY modified_at, object_key)
),
parts AS (
    SELECT batch_id, ingest_date, arrived_at, body
    FROM (SELECT *, unnest(files) AS claim FROM uploads)
    LEFT JOIN landed_files ON object_key = claim.key
    WHERE entity = 'orders' AND ingest_date IS NOT NULL AND row_count > 0
    QUALIFY bool_and(coalesce(strlen(body) = claim.bytes AND md5(body) = claim.checksum, false))
        OVER (PARTITION BY batch_id)
),
uploaded_orders AS (
    SELECT batch_id, ingest_date, arrived_at,
        [CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END
            FOR part IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),', 1)] AS f,
        try_cast(regexp_extract(f[1], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS order_id,
        try_cast(regexp_extract(f[2],
            '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?) *$', 1)
            AS TIMESTAMP) AS order_date,
        try_cast(regexp_extract(f[3], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS order_customer_id,
        coalesce(f[4], '') AS order_status
    FROM (SELECT *, unnest(string_split(body, chr(10))) AS line FROM parts)
),
offered AS (
    SELECT 'database' AS channel, entity, row_key, batch_id, ingest_date,
        epoch_us(arrived_at) AS arrival
    FROM all_clean WHERE entity NOT IN ('orders', 'products')
    UNION ALL BY NAME
    SELECT 'database' AS channel, 'orders' AS entity, order_id AS row_key,
        epoch_us(arrived_at) AS arrival, * EXCLUDE (arrived_at) FROM clean_orders
    UNION ALL BY NAME
    SELECT 'database' AS channel, 'products' AS entity, product_id AS row_key,
        epoch_us(arrived_at) AS arrival, * EXCLUDE (arrived_at) FROM clean_products
    UNION ALL BY NAME
    SELECT 'feed' AS channel, 'products' AS entity, product_id AS row_key,
        epoch_us(arrived_at) AS arrival, * EXCLUDE (arrived_at) FROM feed_products
    UNION ALL BY NAME
    SELECT 'upload' AS channel, 'orders' AS entity, order_id AS row_key,
        epoch_us(arrived_at) AS arrival, * EXCLUDE (arrived_at) FROM uploaded_orders
    WHERE len(f) <= 4 AND order_id IS NOT NULL AND order_date IS NOT NULL
        AND order_customer_id IS NOT NULL
),
silver AS (
    SELECT * FROM offered
    QUALIFY 1 = row_number() OVER (PARTITION BY entity, row_key, ingest_date
        ORDER BY arrival DESC NULLS FIRST, batch_id DESC, order_date DESC, order_customer_id DESC,
            order_status DESC, product_category_id DESC, product_name DESC,
            product_description DESC NULLS LAST, product_price DESC NULLS LAST,
            product_image DESC NULLS LAST, product_brand DESC NULLS LAST, channel)
),
held AS (
    SELECT DISTINCT entity, batch_id, true AS is_held FROM silver o
    WHERE entity = 'orders' AND (order_date::DATE < ingest_date - 7 OR NOT EXISTS (
        SELECT 1 FROM clean_customers c
        WHERE customer_id = order_customer_id AND c.ingest_date <= o.ingest_date))
)
SELECT channel, entity, ingest_date, count(*) AS silver_rows, count(is_held) AS held_rows,
    count(*) FILTER (is_held IS NULL AND ingest_date = gold_date) AS gold_rows
FROM (
    SELECT *, max(ingest_date) FILTER (is_held IS NULL) OVER (PARTITION BY entity, row_key)
        AS gold_date
    FROM silver LEFT JOIN held USING (entity, batch_id))
GROUP BY ALL
UNION ALL
SELECT 'api', 'events', last_fetched::DATE, count(*), 0, 0
FROM (SELECT max(fetched_at) AS last_fetched FROM event_deliveries GROUP BY event_id)
GROUP BY last_fetched::DATE

-- Gold orders after three nights, each starting a day before the source's last loaded window end.
WITH RECURSIVE known AS (
    SELECT try_cast(regexp_extract(f[1], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS order_customer_id
    FROM landable WHERE entity = 'customers'
),
nights AS (SELECT unnest(['2026-03-30', '2026-03-31', '2026-04-01'])::TIMESTAMP AS night),
-- What each night would land for each watermark that it could start from.
cuts AS (
    SELECT * FROM order_records, nights,
        (SELECT night AS since FROM nights UNION ALL SELECT '-infinity'::TIMESTAMP)
    WHERE since < night AND order_date > since - INTERVAL 1 DAY AND order_date <= night
),
cleaned AS (
    SELECT * FROM cuts WHERE order_id IS NOT NULL AND order_customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY source_name, night, since, order_id
        ORDER BY order_date DESC, order_customer_id DESC, order_status DESC)
),
passing AS (
    SELECT source_name, night, since FROM cuts
    EXCEPT SELECT source_name, night, since FROM cleaned ANTI JOIN known USING (order_customer_id)
),
course AS (
    SELECT DISTINCT source_name, (SELECT min(night) FROM nights) AS night,
        '-infinity'::TIMESTAMP AS since
    FROM cuts
    UNION ALL
    SELECT c.source_name, c.night + INTERVAL 1 DAY, coalesce(p.night, c.since)
    FROM course c LEFT JOIN passing p USING (source_name, night, since)
    WHERE c.night < '2026-04-01'
),
loads AS (
    SELECT *, max(night) OVER (PARTITION BY source_name) AS watermark
    FROM course JOIN passing USING (source_name, night, since)
),
items AS (
    SELECT source_name, try_cast(regexp_extract(f[1], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS item_id,
        try_cast(regexp_extract(f[2], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS order_id
    FROM landable
    WHERE entity = 'order_items' AND item_id IS NOT NULL
        AND try_cast(regexp_extract(f[3], '^ *([+-]?\d+) *$', 1) AS BIGINT) IS NOT NULL
        AND try_cast(regexp_extract(f[4], '^ *([+-]?\d+) *$', 1) AS INT) IS NOT NULL
        AND f[5] SIMILAR TO ' *[+-]?\d+(\.\d+)? *' AND f[6] SIMILAR TO ' *([+-]?\d+(\.\d+)?)? *'
),
gold_items AS (
    SELECT order_id
    FROM items JOIN cuts USING (source_name, order_id) JOIN loads USING (source_name, night, since)
    QUALIFY 1 = row_number() OVER (PARTITION BY item_id
        ORDER BY night DESC, source_name DESC, order_id DESC)
)
SELECT order_id, order_date, order_customer_id, order_status, source_name,
    night::DATE AS ingest_date, coalesce(lines, 0) AS line_count, watermark
FROM cleaned JOIN loads USING (source_name, night, since)
LEFT JOIN (SELECT order_id, count(*) AS lines FROM gold_items GROUP BY ALL) USING (order_id)
QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY night DESC, source_name DESC)

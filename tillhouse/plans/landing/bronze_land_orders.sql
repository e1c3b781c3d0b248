-- The order records from a day before the source's watermark up to the ceiling.
WITH watermarks AS (
    SELECT source_name, max(closes) AS watermark
    FROM batch_windows WHERE entity = 'orders' AND is_loaded GROUP BY ALL
)
SELECT source_name, f[1] AS order_id, f[2] AS order_date, f[3] AS order_customer_id,
    f[4] AS order_status, watermark, coalesce(o.order_date <= watermark, false) AS in_lookback
FROM order_records o LEFT JOIN watermarks USING (source_name)
WHERE o.order_date <= '2026-04-01'
    AND (watermark IS NULL OR o.order_date > watermark - INTERVAL 1 DAY)

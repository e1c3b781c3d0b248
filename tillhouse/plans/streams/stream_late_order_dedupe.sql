-- The distinct orders and times among sound rows that came within the lookback.
SELECT order_id, order_date, min(ingest_date) AS first_ingest_date
FROM typed_orders
WHERE NOT (unreadable OR incomplete) AND order_date > ingest_date - 2 AND order_date <= ingest_date
GROUP BY ALL

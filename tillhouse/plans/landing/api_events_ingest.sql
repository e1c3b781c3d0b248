-- The last usable delivery of each event.
SELECT event_id, event_time, kind, customer_id, product_id, request_id,
    fetched_at::DATE AS ingest_date, count(*) OVER (PARTITION BY event_id) AS deliveries
FROM event_deliveries
QUALIFY 1 = row_number() OVER (PARTITION BY event_id
    ORDER BY fetched_at DESC, request_id DESC, place DESC)

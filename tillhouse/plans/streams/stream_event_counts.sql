-- First deliveries that came within a day, by hour and kind.
SELECT date_trunc('hour', event_time) AS hour_start, coalesce(kind, 'unknown') AS kind,
    count(*) AS events, count(DISTINCT customer_id) AS customers
FROM (FROM event_deliveries
    QUALIFY 1 = row_number() OVER (PARTITION BY event_id ORDER BY fetched_at, request_id, place))
WHERE event_time >= fetched_at - INTERVAL 24 HOUR
GROUP BY 1, 2

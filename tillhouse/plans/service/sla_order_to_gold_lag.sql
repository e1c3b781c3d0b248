-- The time from placing each current order to the first load of a batch that held it.
WITH visible AS (
    SELECT order_id, min(loaded_at) AS visible_at
    FROM typed_orders JOIN loaded USING (batch_id)
    WHERE entity = 'orders' AND NOT (unreadable OR incomplete)
    GROUP BY ALL
),
lags AS (
    SELECT order_day,
        if(visible_at < order_date, 0, (epoch_us(visible_at) - epoch_us(order_date)) / 3.6e9)
            AS hours
    FROM current_orders LEFT JOIN visible USING (order_id)
)
SELECT order_day, count(*) AS orders, count(hours) AS visible_orders,
    count(*) FILTER (hours <= 26) AS within_target, within_target / orders AS attainment,
    avg(hours) AS mean_lag_hours, max(hours) AS max_lag_hours
FROM lags GROUP BY order_day

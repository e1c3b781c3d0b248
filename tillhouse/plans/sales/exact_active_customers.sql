-- The distinct buyers of each day, and of the week and the month that end with it.
SELECT d.order_day, count(*) FILTER (o.order_day = d.order_day) AS orders,
    count(DISTINCT order_customer_id) FILTER (o.order_day = d.order_day) AS customers_1d,
    count(DISTINCT order_customer_id) FILTER (o.order_day > d.order_day - 7) AS customers_7d,
    count(DISTINCT order_customer_id) AS customers_30d
FROM (SELECT DISTINCT order_day FROM current_orders) d
JOIN current_orders o ON o.order_day BETWEEN d.order_day - 29 AND d.order_day
GROUP BY d.order_day

-- Each customer's orders before the cutoff, and whether one followed within thirty days.
SELECT order_customer_id AS customer_id, count(*) FILTER (order_day < '2026-03-01') AS prior_orders,
    (DATE '2026-03-01' - max(order_day) FILTER (order_day < '2026-03-01'))::INT AS recency_days,
    bool_or(order_date >= '2026-03-01' AND order_date < '2026-03-31') AS bought
FROM current_orders GROUP BY order_customer_id HAVING prior_orders > 0

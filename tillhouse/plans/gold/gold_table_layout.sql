-- Each customer's orders of March.
SELECT customer_id, customer_state, count(*) AS orders, sum(line_count)::BIGINT AS line_count,
    sum(units)::BIGINT AS units, sum(revenue) AS revenue, max(order_date) AS last_order_at
FROM order_totals LEFT JOIN current_customers USING (customer_id)
WHERE order_date >= '2026-03-01' AND order_date < '2026-04-01'
GROUP BY ALL

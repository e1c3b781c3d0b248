-- Recency, frequency and spend of everyone who has ordered.
SELECT customer_id, (DATE '2026-04-01' - max(order_day))::INT AS recency_days, count(*) AS orders,
    sum(revenue) AS revenue
FROM order_totals GROUP BY ALL

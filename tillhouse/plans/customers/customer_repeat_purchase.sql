-- Each current customer's orders in sequence.
WITH sequenced AS (
    SELECT *, row_number() OVER history AS place,
        (order_day - lag(order_day) OVER history)::INT AS gap
    FROM order_totals WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
)
SELECT customer_id, customer_email AS email_hash, count(order_id) AS orders,
    coalesce(sum(revenue), 0) AS revenue, min(order_date) AS first_order_at,
    max(order_date) AS last_order_at, max(gap) FILTER (place = 2) AS days_to_second,
    avg(gap) AS mean_gap_days, max(gap) AS max_gap_days, count(order_id) >= 2 AS is_repeat
FROM current_customers LEFT JOIN sequenced USING (customer_id)
GROUP BY ALL

-- Scores from the number of customers who are strictly worse.
WITH profiles AS (
    SELECT customer_id, (DATE '2026-04-01' - max(order_day))::INT AS recency_days,
        count(*) AS orders,
        sum(revenue_cents)::BIGINT AS revenue_cents
    FROM order_totals SEMI JOIN current_customers USING (customer_id) GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue_cents) - 1) // count(*) OVER ())::INT AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM profiles

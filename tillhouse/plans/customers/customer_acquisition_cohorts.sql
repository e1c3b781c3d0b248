-- Orders by their customer's first month and the months since.
WITH placed AS (
    SELECT *, date_trunc('month', min(order_day) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM order_totals
),
months AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_day)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers, count(*) AS orders, sum(revenue) AS revenue
    FROM placed GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_customers,
    active_customers / cohort_size AS retention, orders, revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
        AS cumulative_revenue_per_customer
FROM months
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
    USING (cohort_month)

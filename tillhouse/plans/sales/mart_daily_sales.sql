-- Orders and their lines by day, with running figures.
WITH days AS (
    SELECT order_day, count(*) AS orders, count(DISTINCT customer_id) AS customers,
        sum(line_count)::BIGINT AS line_count, sum(units)::BIGINT AS units, sum(revenue) AS revenue
    FROM order_totals GROUP BY ALL
)
SELECT *, revenue / orders AS avg_order_value,
    sum(revenue) OVER (ORDER BY order_day RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d,
    (SELECT revenue FROM days w WHERE w.order_day = d.order_day - 7) AS revenue_week_before,
    sum(revenue) OVER (PARTITION BY date_trunc('month', order_day) ORDER BY order_day)
        AS revenue_month_to_date
FROM days d

-- All order values of each month and status, in ascending order.
SELECT date_trunc('month', order_day)::DATE AS order_month, order_status,
    list(revenue ORDER BY revenue) AS order_values
FROM order_totals WHERE line_count > 0 GROUP BY ALL

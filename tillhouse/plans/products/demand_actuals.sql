-- What each category sold on the forecast days, and on the same weekdays just before.
WITH sold AS (
    SELECT product_category_id AS category_id, order_day, quantity
    FROM sold_lines JOIN current_products USING (product_id)
),
days AS (
    SELECT category_id, DATE '2026-03-17' + unnest(range(14))::INT AS forecast_day
    FROM (SELECT DISTINCT category_id FROM sold WHERE order_day < '2026-03-17')
)
SELECT category_id, forecast_day,
    coalesce(sum(quantity) FILTER (order_day = forecast_day), 0)::BIGINT AS actual_units,
    coalesce(sum(quantity) FILTER (order_day BETWEEN '2026-03-10' AND '2026-03-16'
        AND isodow(order_day) = isodow(forecast_day)), 0)::BIGINT AS baseline_units
FROM days JOIN sold USING (category_id)
GROUP BY ALL

-- The sales summary built from all rows at once.
SELECT order_day, order_status, count(*) AS orders, sum(line_count)::BIGINT AS line_count,
    sum(units)::BIGINT AS units, sum(revenue) AS revenue
FROM order_totals GROUP BY ALL

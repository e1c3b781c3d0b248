-- Sold lines by day.
SELECT order_day, count(DISTINCT order_id) AS orders, count(*) AS line_count,
    sum(quantity)::BIGINT AS units, sum(subtotal) AS revenue
FROM sold_lines GROUP BY ALL

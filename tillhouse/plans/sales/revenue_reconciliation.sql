-- Billed against expected amounts, for orders with a finding.
WITH totals AS (
    SELECT coalesce(order_id, order_item_order_id) AS order_id, order_day,
        count(order_item_id) AS line_count,
        count(order_item_id) - count(order_item_product_price) AS unpriced_lines,
        count(*) FILTER (abs(order_item_subtotal - due) > 0.005) AS mismatched_lines,
        coalesce(sum(order_item_subtotal), 0) AS billed,
        coalesce(sum(coalesce(due, order_item_subtotal)), 0) AS expected
    FROM current_orders
    FULL JOIN (SELECT *, order_item_quantity * order_item_product_price AS due FROM current_items)
        ON order_id = order_item_order_id
    GROUP BY 1, 2
)
SELECT order_id, order_day,
    CASE WHEN order_day IS NULL THEN 'no_order' WHEN line_count = 0 THEN 'no_lines'
        WHEN mismatched_lines > 0 THEN 'amount_mismatch' WHEN unpriced_lines > 0 THEN 'unpriced'
    END AS finding,
    line_count, unpriced_lines, mismatched_lines, billed, expected
FROM totals WHERE finding IS NOT NULL

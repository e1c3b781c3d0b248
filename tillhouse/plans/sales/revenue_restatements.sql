-- Each day's sales from the rows known the morning after, and from the current rows.
WITH first_orders AS (
    SELECT order_id, order_date::DATE AS order_day FROM clean_orders o
    WHERE ingest_date = (SELECT max(ingest_date) FROM clean_orders v
        WHERE v.order_id = o.order_id AND v.ingest_date <= o.order_date::DATE + 1)
),
first_lines AS (
    SELECT order_day, sum(order_item_quantity) AS units, sum(order_item_subtotal) AS revenue
    FROM first_orders JOIN clean_items i ON order_item_order_id = order_id
    WHERE ingest_date = (SELECT max(ingest_date) FROM clean_items v
        WHERE v.order_item_id = i.order_item_id AND v.ingest_date <= order_day + 1)
    GROUP BY ALL
)
SELECT order_day, coalesce(o.orders, 0) AS first_orders,
    coalesce(l.units, 0)::BIGINT AS first_units,
    coalesce(l.revenue, 0) AS first_revenue, coalesce(f.orders, 0) AS final_orders,
    coalesce(f.units, 0)::BIGINT AS final_units, coalesce(f.revenue, 0) AS final_revenue,
    coalesce(o.orders, 0) <> final_orders OR first_units <> final_units
        OR abs(first_revenue - final_revenue) > 0.005 AS restated
FROM (SELECT order_day, count(*) AS orders FROM first_orders GROUP BY ALL) o
LEFT JOIN first_lines l USING (order_day)
FULL JOIN (SELECT order_day, count(*) AS orders, sum(units) AS units, sum(revenue) AS revenue
    FROM order_totals GROUP BY ALL) f USING (order_day)

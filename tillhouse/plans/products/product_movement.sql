-- The sold lines of each current product, overall and in the last two periods of 28 days.
WITH figures AS (
    SELECT product_id, product_category_id AS category_id,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(subtotal), 0) AS revenue, count(DISTINCT order_id) AS orders,
        coalesce(sum(quantity) FILTER (order_day BETWEEN '2026-03-03' AND '2026-03-30'), 0)::BIGINT
            AS units_28d,
        coalesce(sum(quantity) FILTER (order_day BETWEEN '2026-02-03' AND '2026-03-02'), 0)::BIGINT
            AS units_prior_28d,
        max(order_day) AS last_sold_on
    FROM current_products LEFT JOIN sold_lines USING (product_id)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY category_id ORDER BY units_28d DESC))::INT AS category_rank,
    CASE WHEN orders = 0 THEN 'never_sold' WHEN units_28d = 0 THEN 'idle'
        WHEN units_28d > units_prior_28d THEN 'rising'
        WHEN units_28d < units_prior_28d THEN 'falling' ELSE 'steady' END AS movement
FROM figures

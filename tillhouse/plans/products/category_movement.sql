-- Sold lines rolled up by week, department and category.
WITH placed AS (
    SELECT date_trunc('week', order_day)::DATE AS week_start,
        category_department_id AS department_id,
        product_category_id AS category_id, order_id, quantity, subtotal
    FROM sold_lines
    LEFT JOIN current_products USING (product_id)
    LEFT JOIN current_categories c ON c.category_id = product_category_id
),
weeks AS (
    SELECT week_start,
        CASE grouping(department_id, category_id) WHEN 0 THEN 'category' WHEN 1 THEN 'department'
            ELSE 'total' END AS level,
        department_id, category_id, sum(quantity)::BIGINT AS units, sum(subtotal) AS revenue,
        count(DISTINCT order_id) AS orders
    FROM placed GROUP BY week_start, ROLLUP (department_id, category_id)
)
SELECT w.*, w.units / nullif(t.units, 0) AS unit_share, coalesce(b.units, 0) AS units_week_before
FROM weeks w
JOIN weeks t ON t.week_start = w.week_start AND t.level = 'total'
LEFT JOIN weeks b ON b.week_start = w.week_start - 7 AND b.level = w.level
    AND b.department_id IS NOT DISTINCT FROM w.department_id
    AND b.category_id IS NOT DISTINCT FROM w.category_id

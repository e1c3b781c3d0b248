-- The statistics of every gold column, with exact distinct counts.
WITH documents (entity, document) AS (
    SELECT 'departments', to_json(t) FROM current_departments t
    UNION ALL SELECT 'categories', to_json(t) FROM current_categories t
    UNION ALL SELECT 'customers', to_json(t) FROM current_customers t
    UNION ALL SELECT 'products', to_json(t) FROM current_products t
    UNION ALL SELECT 'orders', to_json(t) FROM current_orders t
    UNION ALL SELECT 'order_items', to_json(t) FROM current_items t
)
SELECT entity, field_name, count(document) AS row_count,
    count(document) - count(text) AS null_count,
    (max(strlen(text)) FILTER (expected_type = 'string'))::INT AS max_bytes,
    count(DISTINCT text) AS approx_distinct
FROM (SELECT *, document ->> field_name AS text FROM defined_fields LEFT JOIN documents
    USING (entity))
GROUP BY ALL

-- The ids that current rows name and no current parent has.
WITH links (child_column, parent, missing_id, child_key, ingest_date) AS (
    SELECT 'category_department_id', 'departments', category_department_id, category_id, ingest_date
    FROM current_categories
    UNION ALL SELECT 'product_category_id', 'categories', product_category_id, product_id,
        ingest_date
    FROM current_products
    UNION ALL SELECT 'order_customer_id', 'customers', order_customer_id, order_id, ingest_date
    FROM current_orders
    UNION ALL SELECT 'order_item_order_id', 'orders', order_item_order_id, order_item_id,
        ingest_date
    FROM current_items
    UNION ALL SELECT 'order_item_product_id', 'products', order_item_product_id, order_item_id,
        ingest_date
    FROM current_items
)
SELECT child_column, missing_id, count(*) AS child_rows, min(child_key) AS min_child_key,
    min(ingest_date) AS first_ingest_date,
    bool_or(EXISTS (SELECT 1 FROM all_typed WHERE entity = parent AND row_key = missing_id))
        AS parent_rejected
FROM links
WHERE NOT EXISTS (SELECT 1 FROM all_current WHERE entity = parent AND row_key = missing_id)
GROUP BY child_column, missing_id

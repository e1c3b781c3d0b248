-- Current texts that are longer than their column allows.
WITH texts (entity, row_key, field_name, text) AS (
    SELECT 'departments', department_id, 'department_name', department_name FROM current_departments
    UNION ALL SELECT 'categories', category_id, 'category_name', category_name
    FROM current_categories
    UNION ALL SELECT 'orders', order_id, 'order_status', order_status FROM current_orders
    UNION ALL SELECT 'customers', customer_id, name, text FROM current_customers
        UNPIVOT (text FOR name IN (customer_fname, customer_lname, customer_street, customer_city,
            customer_state, customer_zipcode))
    UNION ALL SELECT 'products', product_id, name, text FROM current_products
        UNPIVOT (text FOR name IN (product_name, product_description, product_image))
)
SELECT entity, row_key, field_name,
    CASE WHEN field_name IN ('department_name', 'category_name', 'customer_street') THEN 256
        WHEN field_name IN ('product_description', 'product_image') THEN 65535
        WHEN field_name = 'product_name' THEN 512
        WHEN field_name = 'customer_state' THEN 8
        WHEN field_name = 'customer_zipcode' THEN 16
        ELSE 64 END AS byte_limit,
    strlen(text)::INT AS byte_length, length(text)::INT AS char_length
FROM texts WHERE byte_length > byte_limit

-- Sold lines with whatever is known of their customer, product, category and department.
SELECT order_item_id, order_id, order_day, order_status, customer_id, customer_state, product_id,
    product_name, product_category_id AS category_id, category_name,
    category_department_id AS department_id, department_name, quantity, subtotal, s.batch_id
FROM sold_lines s
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_products USING (product_id)
LEFT JOIN current_categories c ON c.category_id = product_category_id
LEFT JOIN current_departments d ON d.department_id = category_department_id

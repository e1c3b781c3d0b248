-- The current orders.
SELECT order_id, order_date, order_customer_id, order_status, batch_id FROM current_orders

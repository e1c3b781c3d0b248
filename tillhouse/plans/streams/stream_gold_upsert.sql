-- The current orders, with the delivery that supplied them.
SELECT order_id, order_date, order_customer_id, order_status, batch_id, ingest_date
FROM current_orders

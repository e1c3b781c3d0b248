-- The silver rows of orders.
SELECT * EXCLUDE (arrived_at, unreadable, incomplete) FROM clean_orders

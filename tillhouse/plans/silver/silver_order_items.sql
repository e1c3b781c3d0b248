-- The silver rows of order items.
SELECT * EXCLUDE (arrived_at, unreadable, incomplete) FROM clean_items

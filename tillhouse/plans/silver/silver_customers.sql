-- The silver rows of customers.
SELECT * EXCLUDE (arrived_at, unreadable, incomplete) FROM clean_customers

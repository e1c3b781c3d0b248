-- The silver rows of products.
SELECT * EXCLUDE (arrived_at, unreadable, incomplete) FROM clean_products

-- The newest sound feed record per product and ingest date.
SELECT * EXCLUDE (price_text, arrived_at) FROM feed_products

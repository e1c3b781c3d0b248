-- The latest feed row of each product, and the current products that no feed names.
WITH staged AS (
    SELECT * EXCLUDE (price_text, arrived_at, ingest_date) FROM feed_products
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY product_id)
)
SELECT *, if(product_id IN (SELECT product_id FROM current_products), 'updated', 'inserted')
    AS action
FROM staged
UNION ALL
SELECT product_id, product_category_id, product_name, product_description, product_price,
    product_image, NULL, batch_id, 'kept'
FROM current_products ANTI JOIN staged USING (product_id)

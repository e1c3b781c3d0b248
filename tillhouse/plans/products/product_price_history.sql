-- The periods between changes of a product's list price, and the lines sold in them.
WITH changes AS (
    SELECT product_id, ingest_date AS valid_from, product_price FROM clean_products
    WINDOW history AS (PARTITION BY product_id ORDER BY ingest_date)
    QUALIFY row_number() OVER history = 1
        OR product_price IS DISTINCT FROM lag(product_price) OVER history
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
    FROM changes
)
SELECT p.product_id, valid_from, valid_to, product_price,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(subtotal), 0) AS revenue,
    count(*) FILTER (price < product_price - 0.005) AS discounted_lines
FROM periods p
LEFT JOIN sold_lines s ON s.product_id = p.product_id
    AND order_day >= valid_from AND order_day < coalesce(valid_to, 'infinity')
GROUP BY ALL

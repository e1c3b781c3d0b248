-- The values that hold at least one percent of a join column, counted in full.
WITH named (field_name, key_value) AS (
    SELECT 'order_customer_id', order_customer_id FROM raw_orders
    UNION ALL SELECT 'order_item_order_id', order_item_order_id FROM raw_order_items
    UNION ALL SELECT 'order_item_product_id', order_item_product_id FROM raw_order_items
)
SELECT field_name, key_value, count(*) AS approx_rows,
    (sum(count(*)) OVER (PARTITION BY field_name))::BIGINT AS total_rows
FROM named WHERE key_value IS NOT NULL
GROUP BY field_name, key_value
QUALIFY 100 * approx_rows >= total_rows

-- The item records whose order is in the same source's window.
SELECT source_name, f[1] AS order_item_id, f[2] AS order_item_order_id,
    f[3] AS order_item_product_id, f[4] AS order_item_quantity, f[5] AS order_item_subtotal,
    f[6] AS order_item_product_price
FROM window_items

-- Every product record that fits its columns, as text.
SELECT source_name, f[1] AS product_id, f[2] AS product_category_id, f[3] AS product_name,
    f[4] AS product_description, f[5] AS product_price, f[6] AS product_image
FROM landable WHERE entity = 'products'

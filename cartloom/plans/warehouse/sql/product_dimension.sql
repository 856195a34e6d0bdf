SELECT
    product_id,
    coalesce(nullif(COLUMNS('category_name'), ''), 'unknown'),
    coalesce(COLUMNS('_(g|cm)\z'), round_even(median(COLUMNS('_(g|cm)\z')) OVER (), 0)::INT),
    coalesce(product_photos_qty, 0) AS product_photos_qty,
    category_group_id
FROM $loaded_products

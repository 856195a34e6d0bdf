SELECT
    product_id, product_category_name, product_category_name_english,
    try_cast(regexp_extract(
        trim(COLUMNS('_(g|cm|qty)\z'), ' '), '\A([+-]?[0-9]{1,9})(\.0*)?\z', 1
    ) AS INT),
    category_group_id
FROM raw_products
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN category_mapping USING (product_category_name)

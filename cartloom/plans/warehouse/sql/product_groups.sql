SELECT product_id, product_category_name, category_group_id, group_name
FROM raw_products
LEFT JOIN category_mapping USING (product_category_name)
LEFT JOIN category_groups ON group_id = category_group_id

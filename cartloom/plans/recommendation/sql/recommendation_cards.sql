SELECT
    customer_unique_id, place AS rank, product_id,
    coalesce(product_category_name_english, '?') AS category_english, score, sources, segment,
    last_product, last_product IS NULL AS cold_start
FROM $fused_lists
JOIN $user_profiles USING (customer_unique_id)
LEFT JOIN $product_dimension USING (product_id)

SELECT rank::INT AS rank, product_id, n_units, product_category_name_english AS category_english
FROM $product_popularity LEFT JOIN $product_dimension USING (product_id)
WHERE rank <= 10

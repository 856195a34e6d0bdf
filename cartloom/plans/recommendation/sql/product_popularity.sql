SELECT
    product_id, n_units, row_number() OVER (ORDER BY n_units DESC, product_id) AS rank,
    category_group_id,
    if(category_group_id IS NULL, NULL, row_number() OVER (
        PARTITION BY category_group_id ORDER BY n_units DESC, product_id
    )) AS group_rank
FROM (SELECT product_id, count(*) AS n_units FROM $train_facts GROUP BY product_id)
LEFT JOIN $product_groups USING (product_id)
WHERE product_id IS NOT NULL

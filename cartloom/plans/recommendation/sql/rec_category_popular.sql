SELECT
    customer_unique_id, row_number() OVER shelf::INT AS rank, product_id, top_group_id
FROM $user_profiles JOIN $product_popularity
    ON category_group_id = top_group_id AND group_rank <= len(train_products) + 10
WHERE NOT list_contains(train_products, product_id)
WINDOW shelf AS (PARTITION BY customer_unique_id ORDER BY group_rank)
QUALIFY row_number() OVER shelf <= 10
UNION ALL
SELECT customer_unique_id, rank, product_id, top_group_id
FROM $rec_most_popular JOIN $user_profiles USING (customer_unique_id)
WHERE top_group_id IS NULL

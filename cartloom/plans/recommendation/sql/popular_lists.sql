-- The first ten best sellers that each user doesn't own, for users without train rows too.
SELECT
    customer_unique_id,
    row_number() OVER (PARTITION BY customer_unique_id ORDER BY p.rank)::INT AS rank,
    product_id, n_units
FROM $user_profiles JOIN $product_popularity p ON p.rank <= len(train_products) + 10
WHERE NOT list_contains(train_products, product_id)
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY p.rank) <= 10

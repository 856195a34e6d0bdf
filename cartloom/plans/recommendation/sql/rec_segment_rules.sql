SELECT
    customer_unique_id, row_number() OVER listing::INT AS rank, recommended_item AS product_id,
    u.segment, lift
FROM $user_profiles u
JOIN $segment_rule_mining r ON r.segment = u.segment AND query_item = last_product
WHERE NOT list_contains(train_products, recommended_item)
WINDOW listing AS (PARTITION BY customer_unique_id ORDER BY r.rank)
QUALIFY row_number() OVER listing <= 10

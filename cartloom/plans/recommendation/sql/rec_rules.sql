WITH by_rule AS (
    SELECT customer_unique_id, consequent AS product_id, lift, confidence
    FROM $user_profiles JOIN $last_product_rules ON antecedent = last_product
    WHERE NOT list_contains(train_products, consequent)
)
SELECT
    customer_unique_id, row_number() OVER listing::INT AS rank, product_id,
    if(lift IS NULL, 'popular', 'rule') AS source
FROM by_rule FULL JOIN $rec_most_popular p USING (customer_unique_id, product_id)
WINDOW listing AS (
    PARTITION BY customer_unique_id
    ORDER BY lift DESC NULLS LAST, confidence DESC, if(lift IS NULL, p.rank, 0), product_id
)
QUALIFY row_number() OVER listing <= 10

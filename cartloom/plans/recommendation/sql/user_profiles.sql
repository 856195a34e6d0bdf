WITH users AS (
    SELECT
        customer_unique_id, count(DISTINCT product_id) AS n_products,
        n_products > 1 AS multi_product,
        coalesce(list_sort(list(DISTINCT product_id) FILTER (split = 'train')), [])
        AS train_products,
        first(product_id ORDER BY orderdate DESC, product_id) FILTER (split = 'train')
        AS last_product
    FROM $interaction_split
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
), favourites AS (
    SELECT customer_unique_id, category_group_id AS top_group_id
    FROM $interaction_split JOIN $product_groups USING (product_id)
    WHERE split = 'train' AND category_group_id IS NOT NULL
    GROUP BY customer_unique_id, category_group_id
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY count(*) DESC, category_group_id
    ) = 1
), segments AS (
    SELECT customer_unique_id, region AS segment
    FROM $known_facts JOIN raw_customers USING (customer_id)
    JOIN $customer_regions USING (customer_id)
    WHERE product_id IS NOT NULL AND orderdate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY orderdate DESC, customer_id
    ) = 1
)
FROM users
LEFT JOIN favourites USING (customer_unique_id)
LEFT JOIN segments USING (customer_unique_id)

SELECT
    category_group_id AS group_id, group_name, count(*) AS n_categories,
    sum(n)::BIGINT AS n_products,
    array_to_string(list(category ORDER BY n DESC, category)[:3], ', ') AS top_categories,
    string_agg(category, ', ' ORDER BY n, category) AS all_categories
FROM (
    SELECT category_group_id, group_name, product_category_name AS category, count(*) AS n
    FROM $product_groups WHERE group_name IS NOT NULL GROUP BY ALL
)
GROUP BY category_group_id, group_name

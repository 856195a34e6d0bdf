WITH rules AS (
    SELECT * FROM $association_rule_mining
    UNION ALL BY NAME
    SELECT 'product' AS basket_type, 'segment' AS condition, * FROM $segment_rule_mining
), described AS (
    SELECT * FROM $product_dimension LEFT JOIN category_groups ON group_id = category_group_id
)
SELECT
    basket_type, condition, segment, query_item, recommended_item, rank, support, confidence, lift,
    q.product_category_name AS query_category,
    q.product_category_name_english AS query_category_english,
    q.group_name AS query_category_group,
    r.product_category_name AS recommended_category,
    r.product_category_name_english AS recommended_category_english,
    r.group_name AS recommended_category_group
FROM rules
LEFT JOIN described q ON q.product_id = query_item
LEFT JOIN described r ON r.product_id = recommended_item

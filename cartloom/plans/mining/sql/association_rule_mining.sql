WITH rules AS (
    SELECT 'category' AS basket_type, 'all' AS condition, * FROM $category_rules
    UNION ALL BY NAME SELECT 'product' AS basket_type, 'all' AS condition, * FROM $product_rules
    UNION ALL BY NAME SELECT 'category' AS basket_type, * FROM $conditional_category_rules
)
SELECT
    basket_type, condition, antecedent AS query_item, consequent AS recommended_item,
    row_number() OVER (
        PARTITION BY basket_type, condition, antecedent
        ORDER BY lift DESC, confidence DESC, consequent
    )::INT AS rank,
    support, confidence, lift
FROM rules
QUALIFY antecedent <> '' AND consequent <> ''

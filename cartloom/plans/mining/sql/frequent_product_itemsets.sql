WITH itemsets(itemset, n_items, n_baskets, n) AS (
    SELECT DISTINCT product_id, 1, n_product, count(DISTINCT order_id) OVER ()
    FROM $frequent_members
    UNION ALL
    SELECT antecedent || '|' || consequent, 2, n_both, n
    FROM $product_pair_counts WHERE antecedent < consequent
)
SELECT itemset, n_items, n_baskets, n_baskets / n AS support
FROM itemsets
WHERE n_baskets >= 0.0003 * n

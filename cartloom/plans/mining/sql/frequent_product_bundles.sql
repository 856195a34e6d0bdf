WITH RECURSIVE held(order_id, itemset, last_item, n_items, n) AS (
    SELECT order_id, product_id, product_id, 1, count(DISTINCT order_id) OVER ()
    FROM $frequent_members
    UNION ALL
    SELECT order_id, itemset || '|' || product_id, product_id, n_items + 1, n
    FROM held JOIN $frequent_members USING (order_id)
    WHERE product_id > last_item
    QUALIFY count(*) OVER (PARTITION BY itemset, product_id) >= greatest(2, 0.0003 * n)
)
SELECT itemset, n_items, count(*) AS n_baskets, count(*) / n AS support
FROM held
WHERE n_items >= 3
GROUP BY itemset, n_items, n

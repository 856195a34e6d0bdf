WITH items AS (
    SELECT product_id, category_group_id, price_bucket
    FROM $product_popularity
    SEMI JOIN raw_products USING (product_id)
    LEFT JOIN $product_price_buckets USING (product_id)
)
SELECT
    a.product_id, b.product_id AS neighbor_id,
    (a.category_group_id IS NOT DISTINCT FROM b.category_group_id)::INT / 2
    + (a.price_bucket IS NOT DISTINCT FROM b.price_bucket)::INT / 2 AS similarity
FROM items a JOIN items b ON a.product_id <> b.product_id
WHERE similarity > 0
QUALIFY row_number() OVER (
    PARTITION BY a.product_id ORDER BY similarity DESC, b.product_id
) <= 200

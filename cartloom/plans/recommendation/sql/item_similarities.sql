-- The cosine of every ordered pair of products with a common buyer.
WITH buyers AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM $owned_products)
SELECT
    a.product_id, b.product_id AS neighbor_id, count(*) AS shared_users,
    count(*) / sqrt(a.n * b.n) AS similarity
FROM buyers a JOIN buyers b USING (customer_unique_id)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n

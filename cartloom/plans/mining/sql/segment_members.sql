-- Each order's distinct products with its segment, and whether the segment keeps the product.
WITH members AS (
    SELECT DISTINCT region AS segment, order_id, product_id
    FROM $known_facts JOIN $customer_regions USING (customer_id)
    WHERE product_id IS NOT NULL AND region IS NOT NULL
), products AS (
    SELECT
        segment, product_id, count(*) AS n_product,
        n_product >= 2
        AND row_number() OVER (PARTITION BY segment ORDER BY n_product DESC, product_id) <= 500
        AS kept
    FROM members
    GROUP BY segment, product_id
)
SELECT *, count(DISTINCT order_id) FILTER (kept) OVER (PARTITION BY segment) AS n
FROM members JOIN products USING (segment, product_id)

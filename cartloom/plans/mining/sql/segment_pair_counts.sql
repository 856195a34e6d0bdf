-- The ordered pairs of kept products that reach their segment's support.
SELECT
    segment, a.product_id AS query_item, b.product_id AS recommended_item, a.n,
    a.n_product AS n_a, b.n_product AS n_b, count(*) AS n_both
FROM $segment_members a JOIN $segment_members b USING (segment, order_id)
WHERE a.kept AND b.kept AND a.product_id <> b.product_id
GROUP BY ALL
HAVING count(*) >= greatest(2, 0.0003 * a.n)

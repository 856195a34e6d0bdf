-- Every ordered pair of frequent products that share an order.
SELECT
    a.product_id AS antecedent, b.product_id AS consequent, a.n_product AS n_a, b.n_product AS n_b,
    (SELECT count(DISTINCT order_id) FROM $frequent_members) AS n, count(*) AS n_both
FROM $frequent_members a JOIN $frequent_members b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL

SELECT
    row_number() OVER (ORDER BY count(*) DESC, a.product_id, b.product_id)::INT AS rank,
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS cooccurs
FROM $facts a JOIN $facts b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
QUALIFY rank <= 5

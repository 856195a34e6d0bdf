-- Each order's distinct products, without those in under 50 orders.
SELECT *, count(*) OVER (PARTITION BY product_id) AS n_product
FROM (SELECT DISTINCT order_id, product_id FROM $known_facts WHERE product_id IS NOT NULL)
QUALIFY n_product >= 50

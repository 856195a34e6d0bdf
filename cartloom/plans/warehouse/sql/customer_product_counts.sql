SELECT customer_id, product_id, count(*) AS n_units
FROM $facts
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL

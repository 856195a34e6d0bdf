SELECT order_id, list_sort(list(DISTINCT product_id)) AS products
FROM $facts
WHERE product_id IS NOT NULL
GROUP BY order_id

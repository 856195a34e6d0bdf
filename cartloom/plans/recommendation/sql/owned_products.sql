SELECT DISTINCT customer_unique_id, product_id
FROM $interaction_split
WHERE split = 'train' AND customer_unique_id IS NOT NULL

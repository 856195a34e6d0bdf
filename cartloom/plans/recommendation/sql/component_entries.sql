-- The three lists of the hybrid, numbered in the order in which they are read.
SELECT 1 AS list, customer_unique_id, rank, product_id, lift AS score FROM $rec_segment_rules
UNION ALL SELECT 2, customer_unique_id, rank, product_id, score FROM $rec_item_cf
UNION ALL SELECT 3, customer_unique_id, rank, product_id, score FROM $rec_content
UNION ALL
SELECT unnest([2, 3]), customer_unique_id, rank, product_id, NULL
FROM $popular_lists ANTI JOIN $owned_products USING (customer_unique_id)
